"""Parse API responses into records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    forall,
    isnotnull,
    isnull,
    lit,
    map_filter,
    posexplode_outer,
    struct,
    to_date,
    to_json,
    transform_values,
    when,
    xxhash64,
)

from blotter.operators.documents import (
    as_written,
    protect_number_literals,
    with_parsed_json,
)
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import top_n_per_group
from blotter.sources.feeds import FEEDS, Feed, Protocol

# Responses that share this key are attempts at the same request.
REQUEST_KEY_COLUMNS = (
    "run_id",
    "source",
    "endpoint",
    "kind",
    "layer_no",
    "page_offset",
)

_RECORD_TYPE = "map<string, string>"
_FEATURE_TYPE = (
    f"struct<attributes: {_RECORD_TYPE}, geometry: struct<x: string, y: string>>"
)


def filter_responses_by_feed(responses_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the responses for the given feed."""
    return responses_df.filter(col("source") == feed.name)


def uses_protocol(protocol: Protocol) -> Column:
    """Return a predicate for responses whose source uses the protocol. Unknown sources default to ArcGIS."""
    socrata_sources = [feed.name for feed in FEEDS if feed.protocol is Protocol.SOCRATA]
    return equal_null(col("source").isin(socrata_sources), lit(True)) == (
        protocol is Protocol.SOCRATA
    )


def get_latest_responses(
    responses_df: DataFrame, key_columns: Sequence[str] = REQUEST_KEY_COLUMNS
) -> DataFrame:
    """Return the latest attempt per request. This shuffles response bodies, so it is intended for metadata listings."""
    return top_n_per_group(responses_df, key_columns, [desc("response_id")], 1).drop(
        "position"
    )


@dataclass(frozen=True)
class ResponseBatch:
    """A batch of responses to ingest, prepared with one scan of the metadata columns for all feeds.

    `final_pages` holds the latest attempt at each page request. `labels` maps each feed to an order-independent
    fingerprint of its responses.
    """

    responses: DataFrame
    final_pages: DataFrame
    labels: Mapping[str, str]

    @classmethod
    def of(cls, responses_df: DataFrame) -> ResponseBatch:
        """Build a batch. Joining only retried requests avoids shuffling bodies when the retries fit in a broadcast."""
        requests_df = responses_df.groupBy(
            struct(*REQUEST_KEY_COLUMNS).alias("request")
        ).agg(
            count("*").alias("attempts"),
            F.max("response_id").alias("last_id"),
            bit_xor(xxhash64("response_id", "run_id", "fetched_at")).alias(
                "fingerprint"
            ),
        )
        observation = Observation()
        source = col("request.source")
        fingerprints = (
            bit_xor(when(source == feed.name, col("fingerprint"))).alias(feed.name)
            for feed in FEEDS
        )
        retried_df = (
            requests_df.observe(observation, *fingerprints)
            .filter("attempts > 1")
            .select("request", "last_id")
        )
        is_superseded = (struct(*REQUEST_KEY_COLUMNS) == col("request")) & (
            col("response_id") < col("last_id")
        )
        pages_df = responses_df.filter("kind = 'page'").join(
            broadcast_if_small(retried_df), is_superseded, "left_anti"
        )
        return cls(
            responses_df,
            pages_df,
            {
                name: f"pull{(value or 0) % 2**64:X}"
                for name, value in observation.get.items()
            },
        )


def parse_pages(
    pages_df: DataFrame, protocol: Protocol, *, exact_numbers: bool = True
) -> DataFrame:
    """Replace each page's body with a parsed `records` array, which is null for invalid pages.

    Disabling `exact_numbers` is faster but may reformat numeric literals, which is acceptable for counting records.
    """
    body = protect_number_literals(col("body")) if exact_numbers else col("body")
    if protocol is Protocol.ARCGIS:
        return _parse_listing(
            pages_df, body, "features", _FEATURE_TYPE, "attributes"
        ).withColumnRenamed("features", "records")
    records = when(forall("content", lambda record: record.isNotNull()), col("content"))
    return (
        with_parsed_json(pages_df, body, f"array<{_RECORD_TYPE}>")
        .withColumn("records", records)
        .drop("body", "content")
    )


def parse_layers(listings_df: DataFrame) -> DataFrame:
    """Replace each body with the service's parsed `layers` array, which is null for invalid responses."""
    return _parse_listing(
        listings_df, col("body"), "layers", "struct<id: int, name: string>", "id"
    )


def parse_fields(listings_df: DataFrame) -> DataFrame:
    """Replace each body with the layer's parsed `fields` array, which is null for invalid responses."""
    return _parse_listing(
        listings_df, col("body"), "fields", "struct<name: string>", "name"
    )


def flatten_records(pages_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode parsed pages into one raw row per record, plus one row flagged `broken` per invalid page.

    Values keep their original text. Unexpected fields are stored in `other_fields` as JSON, unless the feed has
    private fields. If the pages have a `listed_fields` column, fields missing from it are set to null.
    """
    attributes = col(
        "record.attributes" if feed.protocol is Protocol.ARCGIS else "record"
    )
    field_exprs = {field: attributes[field] for field in feed.fields}
    if "listed_fields" in pages_df.columns:
        field_exprs = {
            field: when(array_contains("listed_fields", field), expr)
            for field, expr in field_exprs.items()
        }
    if feed.has_geometry:
        field_exprs |= {
            "latitude": col("record.geometry.y"),
            "longitude": col("record.geometry.x"),
        }
    field_exprs = {field: as_written(expr) for field, expr in field_exprs.items()}
    if feed.has_private_fields:
        field_exprs["other_fields"] = lit(None).cast("string")
    else:
        extra_fields = map_filter(
            attributes, lambda field, _: ~field.isin(*feed.fields)
        )
        field_exprs["other_fields"] = to_json(
            transform_values(extra_fields, lambda _, value: as_written(value))
        )
    field_exprs |= {
        "extracted_at": col("fetched_at"),
        "extract_date": to_date("fetched_at"),
    }
    return (
        # Compute the flag first: referencing the array alongside the explode would copy it into every output row.
        pages_df.withColumn("broken", isnull("records"))
        .select("*", posexplode_outer("records").alias("position", "record"))
        .drop("records")
        .filter("broken OR position IS NOT NULL")
        .withColumns({field.lower(): expr for field, expr in field_exprs.items()})
        .drop("record", "fetched_at")
    )


def _parse_listing(
    responses_df: DataFrame,
    body: Column,
    array_field: str,
    item_type: str,
    required_field: str,
) -> DataFrame:
    """Parse an array field of an ArcGIS response. A missing array is empty; an `error` key invalidates the response."""
    items = coalesce(f"content.{array_field}", array())
    all_items_valid = forall(items, lambda item: item[required_field].isNotNull())
    return (
        with_parsed_json(
            responses_df,
            body,
            f"struct<error: variant, {array_field}: array<{item_type}>>",
        )
        .withColumn(
            array_field,
            when(
                isnotnull("content") & isnull("content.error") & all_items_valid, items
            ),
        )
        .drop("body", "content")
    )
