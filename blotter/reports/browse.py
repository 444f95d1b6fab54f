"""Incident search, sorting, pagination and display formatting for the event log and the map's search box."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from blotter.functions.arithmetic import floor_div
from blotter.functions.calendar import display_time, epoch_micros
from blotter.functions.conditions import all_of, any_of
from blotter.functions.labels import category_label, jurisdiction_label
from blotter.functions.text import (
    case_key,
    default_if_empty,
    search_terms,
    case_key_from_input,
)
from blotter.operators.frames import numbered
from blotter.operators.ranking import rank_within_groups, top_n_per_group
from blotter.reports.windows import RECENT_DAYS, is_recent
from blotter.taxonomy.classify import with_titles

SORT_ORDERS = ("newest", "oldest", "severity")
PAGE_SIZE = 60
SUGGESTION_COUNT = 8
MIN_SUGGESTION_LENGTH = 3

SEARCHED_COLUMNS = (
    "title",
    "offense_raw",
    "block_address",
    "area_name",
    "city",
    "case_number",
)


@dataclass(frozen=True)
class IncidentFilter:
    """Filter settings for the map and the event log. None matches all values."""

    days: int = RECENT_DAYS
    min_severity: int = 1
    jurisdiction: str | None = None
    category: str | None = None

    def condition(self, as_of: datetime) -> Column:
        """Build the predicate that selects fact rows matching this filter."""
        codes = {"jurisdiction": self.jurisdiction, "offense_category": self.category}
        code_filters = [
            col(column) == code for column, code in codes.items() if code is not None
        ]
        return all_of(
            [
                is_recent(as_of, self.days),
                col("severity_weight") >= self.min_severity,
                *code_filters,
            ]
        )


def filter_geolocated(incidents: DataFrame) -> DataFrame:
    """Return the incidents that have both a latitude and a longitude."""
    return incidents.filter("latitude IS NOT NULL AND longitude IS NOT NULL")


def build_map_views(
    facts: DataFrame, views: Mapping[int, IncidentFilter], as_of: datetime
) -> DataFrame:
    """Return the geolocated incidents matching each map filter, tagged with the filter's `view_no`."""
    conditions = {view_no: view.condition(as_of) for view_no, view in views.items()}
    return _match_conditions(
        filter_geolocated(facts).filter(any_of(conditions.values())),
        conditions,
        "view_no",
    )


def search(incidents: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return incidents, with their `title`, where every term of a `query` appears in at least one display field."""
    labels = category_label(col("offense_category")), jurisdiction_label(
        col("jurisdiction")
    )
    searchable = with_titles(incidents).withColumn(
        "text", lower(concat_ws(" ", *SEARCHED_COLUMNS, *labels))
    )
    conditions = {
        query: all_of(map(col("text").contains, search_terms(query)))
        for query in queries
    }
    return _match_conditions(searchable, conditions, "query").drop("text")


def find_cases(incidents: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return incidents whose case number contains a `query`, ignoring punctuation in both."""
    keyed_incidents = incidents.withColumn("case_key", case_key(col("case_number")))
    key = col("case_key")
    conditions = {
        query: (key != "") & key.contains(case_key_from_input(query))
        for query in queries
    }
    return _match_conditions(keyed_incidents, conditions, "query").drop("case_key")


def suggest_cases(
    incidents: DataFrame, queries: Sequence[str], limit: int = SUGGESTION_COUNT
) -> DataFrame:
    """Return the newest autocomplete matches for each partial case number that meets `MIN_SUGGESTION_LENGTH`."""
    valid_queries = [
        query
        for query in queries
        if len(case_key_from_input(query)) >= MIN_SUGGESTION_LENGTH
    ]
    latest_matches = top_n_per_group(
        find_cases(incidents, valid_queries),
        ["query"],
        [desc("occurred_at"), "incident_key"],
        limit,
    )
    return with_titles(latest_matches).select(
        "query",
        "position",
        "incident_key",
        concat(lit("#"), "case_number").alias("label"),
        concat_ws(" · ", "title", jurisdiction_label(col("jurisdiction"))).alias(
            "hint"
        ),
    )


def build_incident_cards(
    incidents: DataFrame, *passthrough_columns: str | Column
) -> DataFrame:
    """Select `passthrough_columns`, then each incident's display fields, including its title and original agency label."""
    return with_titles(incidents).select(
        *passthrough_columns,
        "incident_key",
        "title",
        jurisdiction_label(col("jurisdiction")).alias("jurisdiction_label"),
        category_label(col("offense_category")).alias("category_label"),
        default_if_empty(col("block_address"), "Location withheld").alias("place"),
        default_if_empty(col("offense_raw"), "n/a").alias("agency_label"),
        display_time(col("occurred_at")).alias("when_text"),
    )


def search_event_log(
    incidents: DataFrame,
    query: str = "",
    sort_order: str = "newest",
    page_no: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of search results as incident cards, with their `position` on the page and the total `match_count`."""
    matches = search(incidents, [query]).select(*incidents.columns)
    page = numbered(
        get_page(matches, sort_order, page_no, page_size),
        [_sort_keys()[sort_order], "incident_key"],
    )
    return build_incident_cards(
        page,
        "position",
        matches.agg(count("*")).scalar().alias("match_count"),
        "case_number",
    )


def get_page(
    incidents: DataFrame, sort_order: str, page_no: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of incidents sorted by one of the `SORT_ORDERS`. `page_no` is 1-based.

    Intended for the first few pages, which need no full sort. To paginate the entire log, use `assign_pages`.
    """
    sorted_incidents = incidents.orderBy(_sort_keys()[sort_order], "incident_key")
    return sorted_incidents.offset((page_no - 1) * page_size).limit(page_size)


def assign_pages(incidents: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign every incident a `page_no` and `position` for each `sort_order`."""
    sort_keys = _sort_keys()
    keyed_incidents = (
        incidents.withColumns(sort_keys)
        .unpivot("incident_key", list(sort_keys), "sort_order", "key")
        .select("sort_order", "key.*", "incident_key")
    )
    row_offset = col("position") - 1
    return rank_within_groups(
        keyed_incidents, ["sort_order"], ["major", "minor", "incident_key"]
    ).select(
        "sort_order",
        (floor_div(row_offset, page_size) + 1).alias("page_no"),
        (row_offset % page_size + 1).cast("int").alias("position"),
        "incident_key",
        col("group_rows").alias("match_count"),
    )


def _sort_keys() -> dict[str, Column]:
    """Return an ascending key for each sort order. The keys share one type so that a single sort can handle them all."""
    occurred_micros = epoch_micros(col("occurred_at"))
    severity = col("severity_weight").cast("int")
    constant_key = lit(0)
    keys = {
        "newest": (constant_key, -occurred_micros),
        "oldest": (constant_key, occurred_micros),
        "severity": (-severity, -occurred_micros),
    }
    return {
        order: struct(major.alias("major"), minor.alias("minor"))
        for order, (major, minor) in keys.items()
    }


def _match_conditions(
    incidents: DataFrame,
    conditions: Mapping[str, Column] | Mapping[int, Column],
    key_column: str,
) -> DataFrame:
    """Evaluate all conditions in one scan; return a row per incident and matching condition, with its key in `key_column`."""
    matched_keys = [when(condition, key) for key, condition in conditions.items()] or [
        lit(None).cast("string")
    ]
    return incidents.select(
        explode(array(*matched_keys)).alias(key_column), "*"
    ).filter(isnotnull(key_column))
