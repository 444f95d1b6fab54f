"""Metrics for the daily brief."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    inline,
    lit,
    rint,
    row_number,
    size,
    struct,
    to_date,
    when,
)

from blotter.functions.arithmetic import DAY_AGAINST_FORTNIGHT, divide_half_even
from blotter.functions.calendar import (
    in_date_range,
    days_before,
    epoch_micros,
    timestamp_ntz_literal,
)
from blotter.functions.conditions import lookup, sum_if
from blotter.operators.frames import (
    numbered,
    combine_single_row_frames,
    collect_sorted_list,
)
from blotter.operators.ranking import weighted_mode
from blotter.reports.signals import DEFAULT_RULE, SLICE_COLUMNS, SignalRule
from blotter.storage.scratch import checkpoint_measured
from blotter.taxonomy.classify import with_method, with_titles

FORTNIGHT_DAYS = 14
MIN_DAYS_FOR_PEAK = 7
NOTABLE_COUNT = 6

# The latest date with data is normally at most this many days old.
STALE_AFTER_DAYS = 14

# Number of top entries per dimension that fit on the share card.
CARD_TOP_N = {"jurisdiction": 4, "category": 5}

NOTABLE_COLUMNS = (
    "incident_key",
    "jurisdiction",
    "offense_category",
    "severity_weight",
    "occurred_at",
    "offense_raw",
    "method",
    "block_address",
    "area_name",
)


@dataclass(frozen=True)
class Brief:
    """Reports for one full calendar day. `day` is the report date, or None if the warehouse has no data.

    All reports except `notable` use `daily`: the `incident_count` per `occurred_date` and slice for the trailing weeks.
    """

    facts: DataFrame
    day: date | None
    daily: DataFrame
    rule: SignalRule = DEFAULT_RULE

    @classmethod
    def of(
        cls,
        facts: DataFrame,
        as_of: datetime,
        rule: SignalRule = DEFAULT_RULE,
        counts: DataFrame | None = None,
    ) -> Brief:
        """Build the brief for the date of the latest incident that occurred at or before `as_of`.

        A single scan of recent weeks finds the date and computes the counts. The full history is scanned only if every
        feed is stale. Pass the output of `compute_headline_counts` as `counts` to avoid these fact table scans.
        """
        if counts is None:
            counted = facts.withColumn("total_records", lit(1))
        else:
            counted = counts.withColumnRenamed("earliest", "occurred_at")
        today = as_of.date()
        days = max(rule.lookback_days + 1, FORTNIGHT_DAYS)
        daily_counts, report_date = _compute_daily_counts(
            counted, as_of, today, days + STALE_AFTER_DAYS
        )
        if report_date is None:
            history = counted.filter(col("occurred_at") <= timestamp_ntz_literal(as_of))
            report_date = history.agg(F.max("occurred_at").cast("date")).first()[0]
        if report_date is not None and (today - report_date).days > STALE_AFTER_DAYS:
            daily_counts, report_date = _compute_daily_counts(
                counted, as_of, report_date, days
            )
        return cls(facts, report_date, daily_counts, rule)

    def breakdown(self) -> DataFrame:
        """Rank jurisdictions and categories separately by incident count on the report date."""
        dimension_window = Window.partitionBy("dimension")
        count = col("incident_count")
        return (
            self._counts_by_code()
            .withColumn(
                "position",
                row_number().over(dimension_window.orderBy(count.desc(), "code")),
            )
            .withColumn("bar_length", count / F.max(count).over(dimension_window))
            .withColumn(
                "on_card", col("position") <= lookup(col("dimension"), CARD_TOP_N)
            )
        )

    def fortnight(self) -> DataFrame:
        """Return totals for dates with data in the 14-day window, with the mean, the report date's band and a peak flag."""
        date_count = size("last14")
        fortnight_total = col("fortnight_total")
        daily_totals = self._totals().select("*", inline("last14"))
        return daily_totals.select(
            "occurred_date",
            "incident_count",
            (fortnight_total / date_count).alias("mean_count"),
            DAY_AGAINST_FORTNIGHT.of(col("total") * date_count, fortnight_total).alias(
                "latest_band"
            ),
            equal_null("occurred_date", "peak.occurred_date").alias("is_reported_peak"),
        )

    def baselines(self) -> DataFrame:
        """Return the `incident_count` and `baseline_total` of each slice with a nonzero same-weekday baseline."""
        is_report_date = col("age") == 0
        return (
            self._last_days(self.rule.lookback_days + 1)
            .filter("age % 7 = 0")
            .groupBy(*SLICE_COLUMNS)
            .agg(
                sum_if(is_report_date, "incident_count").alias("incident_count"),
                sum_if(~is_report_date, "incident_count").alias("baseline_total"),
            )
            .filter("baseline_total > 0")
        )

    def signals(self) -> DataFrame:
        """Return spikes and lulls, largest deviation first. Detection uses exact ratios; ranking uses rounded ones."""
        count = col("incident_count")
        baseline_total = col("baseline_total")
        weeks = lit(self.rule.weeks)
        scored_slices = self.baselines().select(
            *SLICE_COLUMNS,
            "incident_count",
            divide_half_even(baseline_total, weeks, 1).alias("baseline"),
            divide_half_even(count * weeks, baseline_total, 2).alias("ratio"),
            self.rule.direction(count).alias("direction"),
        )
        percent_deviation = F.abs(rint(100 * col("ratio")) - 100)
        return numbered(
            scored_slices.filter("direction IS NOT NULL"),
            [-percent_deviation, *SLICE_COLUMNS],
        )

    def notable(self, count: int = NOTABLE_COUNT) -> DataFrame:
        """Return the report date's top incidents by severity, then recency, with titles that include the weapon."""
        sort_keys = [
            -col("severity_weight").cast("int"),
            -epoch_micros(col("occurred_at")),
            "incident_key",
        ]
        is_report_date = (
            in_date_range(col("occurred_at"), self.day, self.day)
            if self.day
            else lit(False)
        )
        top_incidents = (
            self.facts.filter(is_report_date)
            .select(*NOTABLE_COLUMNS)
            .orderBy(*sort_keys)
            .limit(count)
        )
        title = with_method(col("title"), col("method"))
        return with_titles(numbered(top_incidents, sort_keys)).select(
            "position", *NOTABLE_COLUMNS, title.alias("title")
        )

    def digest(self) -> DataFrame:
        """Combine the reports into one nested row, used to render the page, the email and the share card."""
        entry = struct("code", "incident_count")
        sort_keys = [-col("incident_count"), "code"]
        breakdowns = (
            collect_sorted_list(entry, sort_keys, col("dimension") == dimension).alias(
                f"by_{dimension}"
            )
            for dimension in CARD_TOP_N
        )
        report_rows = collect_sorted_list(struct("*"), ["position"])
        return combine_single_row_frames(
            self._totals(),
            self._counts_by_code().agg(*breakdowns),
            self.notable().agg(report_rows.alias("notable")),
            self.signals().agg(report_rows.alias("signals")),
        )

    @property
    def _latest_day(self) -> Column:
        return lit(self.day).cast("date").alias("latest_day")

    def _last_days(self, count: int) -> DataFrame:
        """Return the daily counts for the `count` days ending on the report date, with their `age` in days."""
        counts_with_age = self.daily.withColumn(
            "age", days_before(self.day, col("occurred_date"))
        )
        return counts_with_age.filter(col("age").between(0, count - 1))

    def _counts_by_code(self) -> DataFrame:
        """Return the report date's `incident_count` per `dimension` and `code`."""
        return (
            self._last_days(1)
            .withColumnRenamed("offense_category", "category")
            .unpivot("incident_count", list(CARD_TOP_N), "dimension", "code")
            .groupBy("dimension", "code")
            .agg(self._latest_day, F.sum("incident_count").alias("incident_count"))
        )

    def _totals(self) -> DataFrame:
        """Aggregate all slices into a single row of totals.

        Unlike a slice's baseline, the same-weekday average excludes dates with no data, treating them as outages.
        `peak` is null unless at least `MIN_DAYS_FOR_PEAK` dates have data and the peak precedes the report date.
        """
        age = col("age")
        entry = struct("occurred_date", "incident_count")
        in_fortnight = age < FORTNIGHT_DAYS
        is_earlier_same_weekday = (age % 7 == 0) & age.between(
            1, self.rule.lookback_days
        )
        totals = (
            self._last_days(max(self.rule.lookback_days + 1, FORTNIGHT_DAYS))
            .groupBy("occurred_date", "age")
            .agg(F.sum("incident_count").alias("incident_count"))
            .agg(
                self._latest_day,
                sum_if(age == 0, "incident_count").alias("total"),
                sum_if(age == 1, "incident_count").alias("prev_day_total"),
                sum_if(is_earlier_same_weekday, "incident_count").alias(
                    "weekday_total"
                ),
                count_if(is_earlier_same_weekday).alias("weekday_dates"),
                sum_if(in_fortnight, "incident_count").alias("fortnight_total"),
                collect_sorted_list(entry, ["occurred_date"], in_fortnight).alias(
                    "last14"
                ),
                weighted_mode(entry, when(in_fortnight, col("incident_count"))).alias(
                    "peak"
                ),
            )
        )
        should_report_peak = (size("last14") >= MIN_DAYS_FOR_PEAK) & (
            col("peak.occurred_date") < self.day
        )
        return totals.withColumns(
            {
                "trailing_avg_same_weekday": divide_half_even(
                    col("weekday_total"), col("weekday_dates"), 1
                ),
                "peak": when(should_report_peak, col("peak")),
            }
        )


def _compute_daily_counts(
    counted: DataFrame, as_of: datetime, last: date, days: int
) -> tuple[DataFrame, date | None]:
    """Return counts for the `days` dates ending on `last`, and the latest of those dates with an incident up to `as_of`.

    Each row of `counted` represents `total_records` incidents for one date and slice, the earliest at `occurred_at`.
    """
    occurred_at = col("occurred_at")
    start_date = date.fromordinal(max(last.toordinal() - days + 1, 1))
    daily_counts, metrics = checkpoint_measured(
        counted.filter(in_date_range(occurred_at, start_date, last))
        .groupBy(to_date(occurred_at).alias("occurred_date"), *SLICE_COLUMNS)
        .agg(
            F.sum("total_records").alias("incident_count"),
            F.min(occurred_at).alias("earliest"),
        ),
        day=F.max(
            when(col("earliest") <= timestamp_ntz_literal(as_of), col("occurred_date"))
        ),
    )
    # A few weeks of counts fit in one partition, which avoids shuffles in downstream reports.
    return daily_counts.drop("earliest").coalesce(1), metrics["day"]
