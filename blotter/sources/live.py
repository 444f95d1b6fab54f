"""Pull data from the agencies' web services.

A pull only records the raw responses. These go through the same extraction as previously recorded responses, so
all network activity can be replayed and audited.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    lit,
    mode,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.functions.conditions import constant_map, lookup
from blotter.operators.frames import local_frame, union_all
from blotter.operators.joins import broadcast_if_small, semi_join
from blotter.schema import RESPONSE_COLUMNS
from blotter.sources.discovery import discover_first_layers, discover_usable_services
from blotter.sources.extract import select_pgc_endpoints, select_year_layers
from blotter.sources.feeds import DC, FAIRFAX, MOCO, PGC, PWC, PWC_LAYER, Feed, Protocol
from blotter.sources.fetching import ATTEMPT_SCHEMA, Client
from blotter.sources.pulls import PULL_KEY, audit_pulls, count_page_records
from blotter.sources.responses import REQUEST_KEY_COLUMNS, filter_responses_by_feed
from blotter.sources.watermarks import Watermarks
from blotter.storage.scratch import checkpoint, stage

log = logging.getLogger(__name__)

# Takes requests of one kind and returns one row per attempt.
Fetcher = Callable[[DataFrame, str], DataFrame]

_FAIRFAX_SERVICES = "https://services9.arcgis.com/kYvfX7YK8OobHItA/arcgis/rest/services"
_PWC_SERVICES = "https://services2.arcgis.com/0Q7l03Ls62VG0fy4/arcgis/rest/services"

# The agencies' public open-data endpoints.
URLS = {
    MOCO: {"current": "https://data.montgomerycountymd.gov/resource/icn6-v9z3.json"},
    DC: {
        "incidents": "https://maps2.dcgis.dc.gov/dcgis/rest/services/FEEDS/MPD/FeatureServer"
    },
    PGC: {
        "historical": "https://data.princegeorgescountymd.gov/resource/wb4e-w4nf.json",
        "current": "https://data.princegeorgescountymd.gov/resource/xjru-idbe.json",
    },
    FAIRFAX: {
        "person": f"{_FAIRFAX_SERVICES}/CrimesAgainstPerson_CST_FCPOD_FC/FeatureServer",
        "property": f"{_FAIRFAX_SERVICES}/CrimesAgainstProperty_CST_FCPOD_FC/FeatureServer",
        "society": f"{_FAIRFAX_SERVICES}/CrimesAgainstSociety_FCPOD_FC/FeatureServer",
    },
    PWC: {"reports": f"{_PWC_SERVICES}/Public_Crime_Reports/FeatureServer"},
}

# EPSG code of the latitude/longitude coordinate system.
WGS84 = 4326

# Default row ID field of an ArcGIS layer, used unless its listing specifies another.
OBJECT_ID = "OBJECTID"

# Request kinds in dependency order: each needs the responses to the previous one.
_REQUEST_KINDS = ("layers", "fields", "page")


def pull(
    spark: SparkSession, watermarks: Watermarks, as_of: datetime, client: Client
) -> DataFrame:
    """Fetch every feed's records past its watermark. Returns all attempts as responses, each with its `failure`."""
    run = local_frame(
        spark, "run_id bigint", [[int(as_of.replace(tzinfo=UTC).timestamp())]]
    )
    listings, pulls = _plan_pulls(
        dict.fromkeys(URLS, run), watermarks, as_of, partial(_fetch, client=client)
    )
    pages = _fetch(
        pulls.withColumn("lane", explode(sequence(lit(0), lit(client.lanes - 1)))),
        "page",
        client,
    )
    attempts = listings.unionByName(
        _drop_trailing_pages(pages, pages.where("is_short"))
    )
    failures = (
        attempts.where("failure IS NOT NULL")
        .groupBy("source")
        .agg(count("*"), mode("failure", True))
    )
    for source, failure_count, most_common_failure in failures.collect():
        log.warning(
            "%s: %d attempts failed, most often with %s",
            source,
            failure_count,
            most_common_failure,
        )
    return attempts.select(*RESPONSE_COLUMNS, "failure")


def replay_pulls(
    responses: DataFrame, watermarks: Watermarks, as_of: datetime
) -> DataFrame:
    """Plan the same requests as `pull` for every recorded run and replay them offline against `responses`.

    Returns each planned pull's `url` and `parameters`, with the `audit_pulls` columns for what a client would have
    seen: each page's attempts within the retry limit, up to the first short page. A pull with none is 'unanswered'.
    """
    attempt_number = row_number().over(
        Window.partitionBy(*REQUEST_KEY_COLUMNS).orderBy("response_id")
    )
    excess_attempts = (
        responses.withColumn("attempt", attempt_number)
        .where(col("attempt") > Client.attempts)
        .select("response_id")
    )
    allowed_attempts = responses.join(
        broadcast_if_small(excess_attempts), "response_id", "left_anti"
    )

    def fetch_recorded(requests: DataFrame, kind: str) -> DataFrame:
        return semi_join(
            allowed_attempts.where(col("kind") == kind),
            broadcast_if_small(requests.select(*PULL_KEY)),
            PULL_KEY,
        )

    runs = checkpoint(responses.select("source", "run_id").distinct())
    _, pulls = _plan_pulls(
        {feed: filter_responses_by_feed(runs, feed) for feed in URLS},
        watermarks,
        as_of,
        fetch_recorded,
    )
    pages = fetch_recorded(pulls := checkpoint(pulls), "page")
    audit = audit_pulls(
        _drop_trailing_pages(
            pages, count_page_records(pages).where("records < page_size")
        )
    )
    planned_pulls = pulls.select(
        *PULL_KEY,
        "url",
        to_json("parameters").alias("parameters"),
        struct(*PULL_KEY).alias("pull"),
    )
    report = planned_pulls.join(
        audit.withColumn("pull", struct(*PULL_KEY)).drop(*PULL_KEY), "pull", "left"
    ).drop("pull")
    return report.fillna(
        {"attempts": 0, "pages": 0, "records": 0, "status": "unanswered"}
    )


def _plan_pulls(
    runs_by_feed: Mapping[Feed, DataFrame],
    watermarks: Watermarks,
    as_of: datetime,
    fetch: Fetcher,
) -> tuple[DataFrame, DataFrame]:
    """Fetch the listings that each `run_id` needs. Returns the listing responses and one request per planned pull."""
    since = {feed: watermarks.since(feed) for feed in URLS}

    def build_targets(
        feed: Feed, endpoints: Iterable[str] = (), layer_no: int | None = None
    ) -> DataFrame:
        endpoint = explode(lit(list(endpoints or URLS[feed])))
        return runs_by_feed[feed].select(
            "run_id",
            endpoint.alias("endpoint"),
            lit(layer_no).cast("int").alias("layer_no"),
        )

    layers = fetch(
        union_all(
            _build_listing_requests(build_targets(feed), feed) for feed in (DC, FAIRFAX)
        ),
        "layers",
    )
    fairfax_layers = filter_responses_by_feed(layers, FAIRFAX)
    fields = fetch(
        _build_listing_requests(discover_first_layers(fairfax_layers), FAIRFAX),
        "fields",
    )

    (dc_endpoint,) = URLS[DC]
    pulls = {
        MOCO: build_targets(MOCO),
        DC: select_year_layers(layers, since[DC], as_of).withColumn(
            "endpoint", lit(dc_endpoint)
        ),
        PGC: build_targets(PGC, select_pgc_endpoints(since[PGC])),
        FAIRFAX: discover_usable_services(fairfax_layers.union(fields), FAIRFAX),
        PWC: build_targets(PWC, layer_no=PWC_LAYER),
    }
    return layers.union(fields), union_all(
        _build_page_requests(pulls[feed], feed, since[feed]) for feed in pulls
    )


def _build_listing_requests(targets: DataFrame, feed: Feed) -> DataFrame:
    """Build requests that list a service's layers, or a layer's fields if `layer_no` is set."""
    return _build_requests(targets, feed, [col("layer_no")], {"f": "json"})


def _build_page_requests(pulls: DataFrame, feed: Feed, since: datetime) -> DataFrame:
    """Build one request per pull. The time filter and field selection are applied server-side."""
    if feed.protocol is Protocol.SOCRATA:
        requests = _build_socrata_requests(pulls, feed, since)
        offset_param = "$offset"
        size_param = "$limit"
    else:
        requests = _build_arcgis_requests(pulls, feed, since)
        offset_param = "resultOffset"
        size_param = "resultRecordCount"
    return requests.withColumns(
        {
            "offset_parameter": lit(offset_param),
            "size_parameter": lit(size_param),
            "page_size": lit(feed.page_size),
        }
    )


def _build_socrata_requests(pulls: DataFrame, feed: Feed, since: datetime) -> DataFrame:
    """Build Socrata queries. The row ID breaks timestamp ties so that pagination does not skip records."""
    (cursor,) = feed.cursor_fields
    parameters = {
        "$where": f"{cursor} > '{since:%Y-%m-%dT%H:%M:%S}'",
        "$order": f"{cursor} ASC, :id",
    }
    return _build_requests(pulls, feed, [], parameters)


def _build_arcgis_requests(pulls: DataFrame, feed: Feed, since: datetime) -> DataFrame:
    """Build ArcGIS queries. Discovered services use their own cursor and fields. The row ID breaks timestamp ties."""
    is_discovered = "cursor_field" in pulls.columns
    cursor = col("cursor_field") if is_discovered else lit(feed.cursor_fields[0])
    row_id = coalesce("id_field", lit(OBJECT_ID)) if is_discovered else lit(OBJECT_ID)
    allowed_fields = (
        array_join("listed_fields", ",") if is_discovered else ",".join(feed.fields)
    )
    parameters = {
        "where": concat(cursor, lit(f" > TIMESTAMP '{since:%Y-%m-%d %H:%M:%S}'")),
        "orderByFields": format_string("%s ASC, %s ASC", cursor, row_id),
        "outFields": allowed_fields if feed.has_private_fields else "*",
        "returnGeometry": str(feed.has_geometry).lower(),
        "outSR": str(WGS84),
        "f": "json",
    }
    return _build_requests(pulls, feed, [col("layer_no"), lit("query")], parameters)


def _build_requests(
    targets: DataFrame,
    feed: Feed,
    path: list[Column],
    parameters: dict[str, Column | str],
) -> DataFrame:
    return targets.select(
        "run_id",
        lit(feed.name).alias("source"),
        "endpoint",
        "layer_no",
        concat_ws(
            "/",
            lookup(col("endpoint"), URLS[feed]),
            *(part.cast("string") for part in path),
        ).alias("url"),
        constant_map(parameters).alias("parameters"),
        lit(feed.protocol is Protocol.SOCRATA).alias("is_socrata"),
    )


def _fetch(requests: DataFrame, kind: str, client: Client) -> DataFrame:
    """Send the requests and materialize the responses, so that downstream actions do not call the services again."""
    response_id = monotonically_increasing_id() * len(
        _REQUEST_KINDS
    ) + _REQUEST_KINDS.index(kind)
    return stage(
        requests.withColumn("kind", lit(kind))
        .repartition(len(URLS) * client.lanes if kind == "page" else client.lanes)
        .mapInArrow(
            client.fetch, from_arrow_schema(ATTEMPT_SCHEMA, prefer_timestamp_ntz=True)
        )
        .withColumn("response_id", response_id)
    )


def _drop_trailing_pages(pages: DataFrame, short_pages: DataFrame) -> DataFrame:
    """Drop pages after a pull's first short page. They are empty or hold newer records that the next pull fetches."""
    pull_id = struct(*PULL_KEY).alias("pull")
    last_offsets = short_pages.groupBy(pull_id).agg(
        F.min("page_offset").alias("last_offset")
    )
    with_last_offset = pages.select("*", pull_id).join(
        broadcast_if_small(last_offsets), "pull", "left"
    )
    return with_last_offset.where(
        "last_offset IS NULL OR page_offset <= last_offset"
    ).drop("pull", "last_offset")
