"""Trend reports over the full history.

The fact table is scanned once and aggregated to daily counts per jurisdiction and category. Every report here
reads that aggregate, whose size scales with the date range rather than the number of incidents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    date_sub,
    desc,
    every,
    explode,
    inline,
    lit,
    row_number,
    sort_array,
    to_date,
    try_divide,
    when,
)

from blotter.functions.arithmetic import WEEK_OVER_WEEK, per_100k, percent_change
from blotter.functions.calendar import bucket_label, bucket_start, bucket_starts
from blotter.functions.conditions import constant_structs, sum_if
from blotter.functions.labels import (
    JURISDICTIONS,
    POPULATIONS,
    category_order,
    population,
)
from blotter.operators.ranking import top_n_per_group
from blotter.reports.periods import DateExtent, Period
from blotter.reports.windows import filter_plausible_dates
from blotter.storage.scratch import checkpoint_measured


def compute_trend_counts(facts_df: DataFrame, as_of: datetime) -> DataFrame:
    """Count incidents per `occurred_date`, jurisdiction and category, omitting zero counts and implausible dates."""
    return (
        filter_plausible_dates(facts_df, as_of)
        .groupBy(
            to_date("occurred_at").alias("occurred_date"),
            "jurisdiction",
            "offense_category",
        )
        .agg(F.count("*").alias("incident_count"))
    )


def get_data_extent(daily_df: DataFrame) -> DataFrame:
    """Return one row with the date range and distinct ("active") jurisdictions of `compute_trend_counts` output."""
    return daily_df.agg(
        F.min("occurred_date").alias("first_date"),
        F.max("occurred_date").alias("last_date"),
        sort_array(collect_set("jurisdiction")).alias("active_jurisdictions"),
    )


@dataclass(frozen=True)
class TrendHistory:
    """Materialized daily counts, with their date range and the total population of the active jurisdictions."""

    daily: DataFrame
    extent: DateExtent
    active_population: int

    @classmethod
    def of(cls, facts_df: DataFrame, as_of: datetime) -> TrendHistory:
        """Scan the fact table and checkpoint its daily counts. If there are no incidents, every report is empty."""
        jurisdiction = col("jurisdiction")
        today = as_of.date()
        daily_df, metrics = checkpoint_measured(
            compute_trend_counts(facts_df, as_of),
            first=F.min("occurred_date"),
            last=F.max("occurred_date"),
            populated=collect_set(when(jurisdiction.isin(*POPULATIONS), jurisdiction)),
        )
        extent = DateExtent(metrics["first"] or today, metrics["last"] or today)
        return cls(
            daily_df, extent, sum(POPULATIONS[code] for code in metrics["populated"])
        )

    def volume_series(self, periods: Sequence[Period]) -> DataFrame:
        """Return zero-filled incident counts per period, bucket and jurisdiction, with a rate and a bucket label.

        A weekly or monthly bucket may start before its period; only dates within the period are counted.
        """
        return self._volumes(periods).withColumns(
            {
                "per_100k": per_100k(
                    col("incident_count"), population(col("jurisdiction"))
                ),
                "bucket_label": bucket_label(col("bucket_start"), col("granularity")),
            }
        )

    def volume_table(self, period: Period) -> DataFrame:
        """Return a 'count' row and a 'per_100k' row per bucket, with one column per jurisdiction and a total.

        The total rate is computed from the combined population, not by summing the individual rates.
        """
        populations = {**POPULATIONS, "total": self._combined_population(period)}
        is_count = col("measure") == "count"
        value_cols = (
            when(is_count, col(name))
            .otherwise(per_100k(col(name), lit(population_size)))
            .alias(name)
            for name, population_size in populations.items()
        )
        return (
            _pivot_by_jurisdiction(self._volumes([period]), ["bucket_start"])
            .withColumn("measure", explode(lit(["count", "per_100k"])))
            .select("bucket_start", "measure", *value_cols)
        )

    def period_totals(self, periods: Sequence[Period]) -> DataFrame:
        """Return each period's total, share, daily mean and rates, per active jurisdiction and combined."""
        group_cols = ["period", "jurisdiction", "period_start", "period_end"]
        count = col("incident_count")
        population_size = _scope_population()
        daily_mean = count / col("period_days")
        return (
            _add_rollup_rows(self._per_period(periods))
            .groupBy(*group_cols, "period_days", "combined_population")
            .agg(
                sum_if(col("in_period") & col("in_category"), "incident_count").alias(
                    "incident_count"
                )
            )
            .select(
                *group_cols,
                "incident_count",
                try_divide(
                    count, F.max(count).over(Window.partitionBy("period"))
                ).alias("share"),
                daily_mean.alias("daily_mean"),
                per_100k(count, population_size).alias("per_100k"),
                per_100k(daily_mean, population_size).alias("daily_per_100k"),
            )
        )

    def category_deltas(self, periods: Sequence[Period]) -> DataFrame:
        """Compare each category's total with the prior period of equal length, per jurisdiction and combined.

        The comparison is null if the prior period starts before the data, since partial coverage would distort it.
        """
        prior_start = date_sub("period_start", "period_days")
        in_period = col("in_period")
        in_current_or_prior = col("occurred_date").between(
            prior_start, col("period_end")
        )
        is_prior_complete = every(prior_start >= self.extent.first)
        return (
            _add_rollup_rows(
                self._per_period(periods).filter(
                    in_current_or_prior & col("in_category")
                )
            )
            .groupBy("period", "jurisdiction", "offense_category")
            .agg(
                sum_if(in_period, "incident_count").alias("incident_count"),
                when(is_prior_complete, sum_if(~in_period, "incident_count")).alias(
                    "prior_count"
                ),
            )
            .filter("incident_count > 0")
            .withColumn(
                "pct_change", percent_change(col("incident_count"), col("prior_count"))
            )
            .withColumn(
                "position", _category_rank(["period", "jurisdiction"], "incident_count")
            )
        )

    def category_crosstab(self, periods: Sequence[Period]) -> DataFrame:
        """Return counts per period and category, pivoted by jurisdiction and ranked by descending total."""
        crosstab_df = _pivot_by_jurisdiction(
            self._bucketed(periods), ["period", "offense_category"]
        )
        return crosstab_df.withColumn("position", _category_rank(["period"], "total"))

    def peak_buckets(self, periods: Sequence[Period]) -> DataFrame:
        """Return each period's highest-count bucket (the earliest on ties), per jurisdiction and combined."""
        group_cols = ["period", "jurisdiction"]
        buckets_df = _sum_incident_counts(
            _add_rollup_rows(self._bucketed(periods)),
            [*group_cols, "bucket_start", "combined_population"],
        )
        rate = per_100k(col("incident_count"), _scope_population())
        return top_n_per_group(
            buckets_df, group_cols, [desc("incident_count"), "bucket_start"], 1
        ).select(*group_cols, "bucket_start", "incident_count", rate.alias("per_100k"))

    def weekly_changes(self) -> DataFrame:
        """Return the rolling week-over-week change per jurisdiction for every date with two weeks of history."""
        date_window = Window.partitionBy("jurisdiction").orderBy("bucket_start")
        weekly_counts = col("last_7d_count"), col("prev_7d_count")
        return (
            self._volumes([Period("all", self.extent.first, self.extent.last, "day")])
            .select(
                "jurisdiction",
                col("bucket_start").alias("end_date"),
                F.sum("incident_count")
                .over(date_window.rowsBetween(-6, 0))
                .alias("last_7d_count"),
                F.sum("incident_count")
                .over(date_window.rowsBetween(-13, -7))
                .alias("prev_7d_count"),
            )
            .filter(col("end_date") >= self.extent.first + timedelta(days=13))
            .withColumns(
                {
                    "pct_change": percent_change(*weekly_counts),
                    "direction": WEEK_OVER_WEEK.of(*weekly_counts),
                }
            )
        )

    def _combined_population(self, period: Period) -> int:
        return (
            self.active_population
            if period.jurisdiction is None
            else POPULATIONS.get(period.jurisdiction, 0)
        )

    def _each_period(self, periods: Sequence[Period]) -> Column:
        """Return a generator column that explodes each row into one per period, with its settings as columns."""
        settings = (
            {
                "period": period.name,
                "period_start": period.first,
                "period_end": period.last,
                "period_days": period.days,
                "granularity": period.granularity,
                "only_jurisdiction": period.jurisdiction,
                "only_category": period.category,
                "combined_population": self._combined_population(period),
            }
            for period in periods
        )
        return inline(constant_structs(settings))

    def _per_period(self, periods: Sequence[Period]) -> DataFrame:
        """Replicate the daily counts for each period whose jurisdiction they match, without filtering by date."""
        return (
            self.daily.select("*", self._each_period(periods))
            .filter(
                "period_days > 0 AND coalesce(jurisdiction = only_jurisdiction, true)"
            )
            .selectExpr(
                "*",
                "occurred_date BETWEEN period_start AND period_end AS in_period",
                "coalesce(offense_category = only_category, true) AS in_category",
            )
        )

    def _bucketed(self, periods: Sequence[Period]) -> DataFrame:
        """Return the daily counts that match each period's filters, with a `bucket_start` column."""
        filtered_df = self._per_period(periods).filter("in_period AND in_category")
        return filtered_df.withColumn(
            "bucket_start", bucket_start(col("occurred_date"), col("granularity"))
        )

    def _volumes(self, periods: Sequence[Period]) -> DataFrame:
        """Sum the counts per bucket. A union with one zero row per bucket fills the gaps without a join."""
        group_cols = ["period", "granularity", "bucket_start", "jurisdiction"]
        start_dates = bucket_starts(
            col("period_start"), col("period_end"), col("granularity")
        )
        zero_counts_df = (
            self.daily.select("jurisdiction")
            .distinct()
            .select("jurisdiction", self._each_period(periods))
            .filter("period_days > 0")
            .withColumns(
                {
                    "jurisdiction": coalesce("only_jurisdiction", "jurisdiction"),
                    "incident_count": lit(0),
                }
            )
            .withColumn("bucket_start", explode(start_dates))
        )
        return _sum_incident_counts(
            self._bucketed(periods).unionByName(
                zero_counts_df, allowMissingColumns=True
            ),
            group_cols,
        )


def _add_rollup_rows(counts_df: DataFrame) -> DataFrame:
    """Add a copy of each row with a null jurisdiction, representing the rollup across all jurisdictions."""
    return counts_df.withColumn(
        "jurisdiction", explode(array("jurisdiction", lit(None)))
    )


def _scope_population() -> Column:
    jurisdiction = col("jurisdiction")
    return when(jurisdiction.isNull(), col("combined_population")).otherwise(
        population(jurisdiction)
    )


def _sum_incident_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return counts_df.groupBy(*group_cols).agg(
        F.sum("incident_count").alias("incident_count")
    )


def _pivot_by_jurisdiction(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Pivot the known jurisdictions into columns. The total also includes unknown jurisdictions."""
    pivot_cols = (
        sum_if(col("jurisdiction") == code, "incident_count").alias(code)
        for code in JURISDICTIONS
    )
    return counts_df.groupBy(*group_cols).agg(
        *pivot_cols, F.sum("incident_count").alias("total")
    )


def _category_rank(partition_cols: Sequence[str], count_col: str) -> Column:
    order_by = (
        desc(count_col),
        category_order(col("offense_category")),
        "offense_category",
    )
    return row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
