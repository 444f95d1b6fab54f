"""Text generation for the daily brief. All text is derived from the `Brief.digest` row to keep it consistent."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    format_number,
    get,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from blotter.functions.arithmetic import DAY_AGAINST_WEEKDAY
from blotter.functions.calendar import format_long_date, weekday_name
from blotter.functions.conditions import Value, lookup
from blotter.functions.labels import (
    CATEGORIES,
    JURISDICTIONS,
    category_label,
    jurisdiction_label,
)
from blotter.functions.text import counted, format_template, format_thousands
from blotter.reports.summary import NO_DATA_MESSAGE
from blotter.sources.feeds import PGC

MAX_DESCRIBED_SIGNALS = 3

# This feed is published weekly, so it usually has no data for the latest day.
WEEKLY_FEED = PGC.name

# A day is classified as "lopsided" when the ratio of the highest to the lowest jurisdiction count is at least this.
IMBALANCE_RATIO = 2

_BULLET_SCHEMA = """struct<topic: string, jurisdiction: string, offense_category: string, incident_count: bigint,
                    band: string, sentence: string>"""
_PARAGRAPH_SCHEMA = "struct<topic: string, figure: bigint, paragraph: string>"

_BAND_PHRASES = {
    "higher": "higher than",
    "quieter": "quieter than",
    "typical": "typical of",
}
_GEOGRAPHY_PHRASES = {
    "single": "A single jurisdiction reported",
    "lopsided": "The counts differ widely between jurisdictions",
    "even": "The counts are similar across jurisdictions",
}


def compute_brief_metrics(digest: DataFrame) -> DataFrame:
    """Return the metrics used by the narrative as a single row, or no rows if there is no data."""
    metrics = _brief_metric_columns()
    return (
        digest.withColumns(metrics)
        .select("latest_day", "total", *metrics)
        .filter("total > 0")
    )


def bullets(digest: DataFrame) -> DataFrame:
    """Return one row per bullet, with its `position`, topic metadata and `sentence`."""
    return _explode_with_position(with_bullets(digest), "bullets")


def build_narrative(digest: DataFrame) -> DataFrame:
    """Return one row per paragraph, with its `position`, `topic` and key metric (`figure`)."""
    return _explode_with_position(with_paragraphs(digest), "paragraphs")


def with_bullets(digest: DataFrame) -> DataFrame:
    """Add the metric columns and the `bullets` array column."""
    return digest.withColumns(_brief_metric_columns()).withColumn(
        "bullets", _build_bullets()
    )


def with_paragraphs(digest: DataFrame) -> DataFrame:
    """Add the metric columns and the `paragraphs` array column, omitting paragraphs that do not apply to the day."""
    return digest.withColumns(_brief_metric_columns()).withColumn(
        "paragraphs", _build_paragraphs()
    )


def signal_sentence(signal: Column) -> Column:
    """Format one element of the digest's `signals` array as a sentence."""
    return format_template(
        "{place} had a {direction} in {category}: {incidents} against a {weekday} average of {baseline}.",
        place=jurisdiction_label(signal["jurisdiction"]),
        direction=signal["direction"],
        category=category_label(signal["offense_category"]),
        incidents=counted(signal["incident_count"], "incident"),
        weekday=weekday_name(col("latest_day")),
        baseline=format_number(signal["baseline"], 1),
    )


@cache
def _build_bullets() -> Column:
    total = col("total")
    top_count = col("top_count")
    homicides = col("homicides")
    top_category_sentence = format_template(
        "{category} led the day with {incidents}.",
        category=category_label(col("top_category")),
        incidents=counted(top_count, "incident"),
    )
    ordered_bullets = concat(
        array(
            _bullet_struct("total", _total_sentence(), total, band=_baseline_band()),
            _bullet_struct(
                "top_category",
                top_category_sentence,
                top_count,
                category=col("top_category"),
            ),
        ),
        transform("by_jurisdiction", _jurisdiction_bullet),
        array(
            when(
                homicides > 0,
                _bullet_struct(
                    "homicides", _homicide_sentence(), homicides, category="homicide"
                ),
            )
        ),
        transform(F.slice("signals", 1, MAX_DESCRIBED_SIGNALS), _signal_bullet),
    )
    return when(total > 0, array_compact(ordered_bullets)).otherwise(
        array(_bullet_struct("no_data", lit(NO_DATA_MESSAGE)))
    )


@cache
def _build_paragraphs() -> Column:
    has_data = col("total") > 0
    signals = F.slice("signals", 1, MAX_DESCRIBED_SIGNALS)
    late_feed_message = f"{JURISDICTIONS[WEEKLY_FEED]} publishes once a week, and its reports for this day are not in yet."
    topics = [
        ("total", has_data, col("total"), _total_sentence()),
        ("categories", has_data, col("top_count"), _categories_paragraph()),
        ("geography", has_data, size("by_jurisdiction"), _geography_paragraph()),
        (
            "late_feed",
            has_data & col("weekly_feed_absent"),
            lit(None),
            lit(late_feed_message),
        ),
        (
            "signals",
            size(signals) > 0,
            size(signals),
            array_join(transform(signals, signal_sentence), " "),
        ),
        ("homicides", col("homicides") > 0, col("homicides"), _homicide_sentence()),
        ("peak", isnotnull("peak"), col("peak.incident_count"), _peak_sentence()),
    ]
    paragraphs = (
        when(condition, struct(lit(topic), metric, text).cast(_PARAGRAPH_SCHEMA))
        for topic, condition, metric, text in topics
    )
    return array_compact(array(*paragraphs))


@cache
def _brief_metric_columns() -> dict[str, Column]:
    top_category = get("by_category", 0)
    second_category = get("by_category", 1)
    jurisdiction_counts = col("by_jurisdiction.incident_count")
    is_imbalanced = array_max(jurisdiction_counts) >= IMBALANCE_RATIO * array_min(
        jurisdiction_counts
    )
    return {
        "top_category": top_category["code"],
        "top_count": top_category["incident_count"],
        "top_pct": try_divide(100 * top_category["incident_count"], "total"),
        "second_category": second_category["code"],
        "second_count": second_category["incident_count"],
        "homicides": zeroifnull(map_from_entries("by_category")["homicide"]),
        "geography": when(size(jurisdiction_counts) == 1, "single")
        .when(is_imbalanced, "lopsided")
        .otherwise("even"),
        "weekly_feed_absent": ~array_contains("by_jurisdiction.code", WEEKLY_FEED),
    }


def _baseline_band() -> Column:
    """Classify the day's total against the unrounded same-weekday average. Return null if there is no baseline."""
    baseline_days = col("weekday_dates")
    return when(
        baseline_days > 0,
        DAY_AGAINST_WEEKDAY.of(col("total") * baseline_days, col("weekday_total")),
    )


def _total_sentence() -> Column:
    day = col("latest_day")
    count_sentence = format_template(
        "Agencies recorded {incidents} on {date}.",
        incidents=counted(col("total"), "incident"),
        date=format_long_date(day),
    )
    comparison_sentence = format_template(
        "That is {band} recent {weekday}s, which averaged {average}.",
        band=lookup(_baseline_band(), _BAND_PHRASES),
        weekday=weekday_name(day),
        average=format_number("trailing_avg_same_weekday", 1),
    )
    return concat_ws(" ", count_sentence, comparison_sentence)


def _homicide_sentence() -> Column:
    return format_template(
        "The day's reports include {homicides}, counted under {category}.",
        homicides=counted(col("homicides"), "homicide"),
        category=lit(CATEGORIES["homicide"]),
    )


def _peak_sentence() -> Column:
    return format_template(
        "The busiest day of the last two weeks was {date}, with {incidents}.",
        date=format_long_date(col("peak.occurred_date")),
        incidents=counted(col("peak.incident_count"), "incident"),
    )


def _categories_paragraph() -> Column:
    top_category_sentence = format_template(
        "The largest category was {category}, with {incidents} or {percent}% of the day.",
        category=category_label(col("top_category")),
        incidents=counted(col("top_count"), "incident"),
        percent=format_number("top_pct", 1),
    )
    second_category_sentence = format_template(
        "{category} came next, with {count}.",
        category=category_label(col("second_category")),
        count=format_number("second_count", 0),
    )
    return concat_ws(" ", top_category_sentence, second_category_sentence)


def _geography_paragraph() -> Column:
    def format_jurisdiction_count(entry: Column) -> Column:
        return concat_ws(
            " ",
            jurisdiction_label(entry["code"]),
            format_thousands(entry["incident_count"]),
        )

    return format_template(
        "{opening}: {places}.",
        opening=lookup(col("geography"), _GEOGRAPHY_PHRASES),
        places=array_join(
            transform("by_jurisdiction", format_jurisdiction_count), "; "
        ),
    )


def _jurisdiction_bullet(place: Column) -> Column:
    code = place["code"]
    count = place["incident_count"]
    sentence = format_template(
        "{name} recorded {incidents}.",
        name=jurisdiction_label(code),
        incidents=counted(count, "incident"),
    )
    return _bullet_struct("jurisdiction", sentence, count, jurisdiction=code)


def _signal_bullet(signal: Column) -> Column:
    return _bullet_struct(
        "signal",
        signal_sentence(signal),
        signal["incident_count"],
        jurisdiction=signal["jurisdiction"],
        category=signal["offense_category"],
        band=signal["direction"],
    )


def _bullet_struct(
    topic: str,
    sentence: Column,
    count: Value = None,
    *,
    jurisdiction: Value = None,
    category: Value = None,
    band: Value = None,
) -> Column:
    return struct(
        *map(lit, [topic, jurisdiction, category, count, band, sentence])
    ).cast(_BULLET_SCHEMA)


def _explode_with_position(digest: DataFrame, array_column: str) -> DataFrame:
    return digest.select(posexplode(array_column).alias("place", "item")).selectExpr(
        "place + 1 AS position", "item.*"
    )
