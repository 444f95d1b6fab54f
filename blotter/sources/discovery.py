"""Discover which layers and fields to read from a service's metadata listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    coalesce,
    collect_list,
    get,
    get_json_object,
    inline,
    isnull,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    struct,
    when,
)

from blotter.functions.conditions import constant_structs, first_match
from blotter.functions.text import WHITE_SPACE
from blotter.sources.feeds import DC, DC_PINNED_LAYERS, Feed
from blotter.sources.responses import (
    get_latest_responses,
    parse_fields,
    parse_layers,
    filter_responses_by_feed,
)

# Matches dc's yearly layer names, for example "Crime Incidents - 2026" or "Crime Incidents in 2026".
YEAR_LAYER_PATTERN = (
    rf"(?i)Crime Incidents[{WHITE_SPACE}]*(?:-|in)?[{WHITE_SPACE}]*(\d{{4}})"
)

SERVICE_KEY = ["run_id", "endpoint"]


def year_layers(responses: DataFrame) -> DataFrame:
    """Return the year-to-layer mapping for each dc run: `run_id`, `layer_year`, `layer_no` and `origin`.

    If several layers match the same year, the last one listed is used. A run falls back to the pinned layers if
    its listing is missing, invalid or has no yearly layers.
    """
    responses = filter_responses_by_feed(responses, DC)
    discovered_layers = (
        parse_layers(
            get_latest_responses(responses.filter("kind = 'layers'"), ["run_id"])
        )
        .select("run_id", posexplode("layers").alias("place", "layer"))
        .withColumn(
            "layer_year",
            regexp_extract("layer.name", YEAR_LAYER_PATTERN, 1).try_cast("int"),
        )
        .filter("layer_year IS NOT NULL")
        .groupBy("run_id", "layer_year")
        .agg(max_by("layer.id", "place").alias("layer_no"))
        .groupBy("run_id")
        .agg(collect_list(struct("layer_year", "layer_no")).alias("years"))
    )
    pinned_layers = constant_structs(
        {"layer_year": year, "layer_no": layer}
        for year, layer in DC_PINNED_LAYERS.items()
    )
    origin = when(isnull("years"), "pinned").otherwise("listing")
    return (
        responses.select("run_id")
        .distinct()
        .join(discovered_layers, "run_id", "left")
        .select(
            "run_id", inline(coalesce("years", pinned_layers)), origin.alias("origin")
        )
    )


def discover_first_layers(responses: DataFrame) -> DataFrame:
    """Return the first listed `layer_no` per run and endpoint of one feed, excluding services with no layers."""
    return (
        parse_layers(
            get_latest_responses(responses.filter("kind = 'layers'"), SERVICE_KEY)
        )
        .select(*SERVICE_KEY, get("layers", 0)["id"].alias("layer_no"))
        .filter("layer_no IS NOT NULL")
    )


def discover_usable_services(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's usable services, with `layer_no`, `cursor_field`, `id_field` and `listed_fields`.

    Schemas can differ between a feed's services, so `listed_fields` holds the subset of the feed's fields that
    the layer provides.
    """
    layer_key = [*SERVICE_KEY, "layer_no"]
    cursor_field = first_match(
        (array_contains("fields.name", field), field) for field in feed.cursor_fields
    )
    listed_fields = array_intersect(lit(list(feed.fields)), "fields.name")
    listings = get_latest_responses(responses.filter("kind = 'fields'"), layer_key)
    return (
        parse_fields(
            listings.withColumn("id_field", get_json_object("body", "$.objectIdField"))
        )
        .select(
            *layer_key,
            cursor_field.alias("cursor_field"),
            "id_field",
            listed_fields.alias("listed_fields"),
        )
        .filter("cursor_field IS NOT NULL")
        .join(discover_first_layers(responses), layer_key, "left_semi")
    )
