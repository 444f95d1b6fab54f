"""Classify failed requests to the agencies' services and report whether retries succeeded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    from_json,
    isnull,
    json_object_keys,
    max_by,
    row_number,
    struct,
    when,
)

from blotter.operators.documents import as_written, is_json, protect_number_literals
from blotter.operators.frames import computed_once, collect_sorted_list, union_all
from blotter.sources.feeds import Protocol
from blotter.sources.responses import (
    REQUEST_KEY_COLUMNS,
    parse_fields,
    parse_layers,
    parse_pages,
    uses_protocol,
)
from blotter.storage.files import Folder


def write_failure_log(responses: DataFrame, folder: Folder) -> DataFrame:
    """Write one entry per failed attempt to a new folder and return the log.

    Each entry has the request key, the 1-based `attempt` number, its `cause`, the `error` reported by the service,
    and the request's total `attempts` and `last_id`. Response bodies are classified and dropped before the shuffle.
    """
    request_window = Window.partitionBy(*REQUEST_KEY_COLUMNS)
    entries = _with_failure_cause(responses).withColumns(
        {
            "attempt": row_number().over(request_window.orderBy("response_id")),
            "attempts": count("*").over(request_window),
            "last_id": F.max("response_id").over(request_window),
        }
    )
    entries.filter("cause IS NOT NULL").write.parquet(folder.path)
    return folder.spark.read.schema(entries.schema).parquet(folder.path)


def summarize_failed_requests(failure_log: DataFrame) -> DataFrame:
    """Return one row per logged request with its ordered `causes`, whether it `recovered`, and its last error."""
    last_error = max_by("error", when(col("cause") == "service_error", col("attempt")))
    return (
        failure_log.groupBy("last_id", *REQUEST_KEY_COLUMNS, "attempts")
        .agg(
            collect_sorted_list(col("cause"), ["attempt"]).alias("causes"),
            (F.max("attempt") < col("attempts")).alias("recovered"),
            last_error["code"].alias("error_code"),
            last_error["message"].alias("error_message"),
        )
        .withColumnRenamed("last_id", "response_id")
    )


def _with_failure_cause(responses: DataFrame) -> DataFrame:
    """Return each attempt with its failure `cause`, null on success. Only invalid bodies are inspected further."""
    with_text = responses.withColumn("text", col("body"))
    kind = col("kind")
    text = col("text")
    pages = (
        parse_pages(
            with_text.filter((kind == "page") & uses_protocol(protocol)),
            protocol,
            exact_numbers=False,
        )
        for protocol in Protocol
    )
    parsed = [
        *((df, "records") for df in pages),
        (parse_layers(with_text.filter(kind == "layers")), "layers"),
        (parse_fields(with_text.filter(kind == "fields")), "fields"),
    ]
    flagged = union_all(
        df.withColumn("broken", isnull(payload_col)).drop(payload_col)
        for df, payload_col in parsed
    )
    cause = (
        when(~col("broken"), None)
        .when(text.isNull(), "no_answer")
        .when(~is_json(text), "not_json")
        .when(array_contains(json_object_keys(text), "error"), "service_error")
        .otherwise("wrong_shape")
    )
    error = when(
        col("cause") == "service_error",
        struct(
            _extract_error_field(text, "code"), _extract_error_field(text, "message")
        ),
    )
    return computed_once(flagged, {"cause": cause}).select(
        "response_id", *REQUEST_KEY_COLUMNS, "cause", error.alias("error")
    )


def _extract_error_field(body: Column, field_name: str) -> Column:
    """Extract a field of the body's `error` object verbatim; null if it is missing, null or nested."""

    def parse_field(json_text: Column, sql_type: str) -> Column:
        return from_json(json_text, f"error struct<{field_name}: {sql_type}>")["error"][
            field_name
        ]

    is_nested = (
        parse_field(body, "map<string, string>").isNotNull()
        | parse_field(body, "array<string>").isNotNull()
    )
    return when(
        ~is_nested, as_written(parse_field(protect_number_literals(body), "string"))
    ).alias(field_name)
