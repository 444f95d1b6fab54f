"""Test data builders and DataFrame helpers. All incidents, IDs and locations in the tests are synthetic."""

import json
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from blotter.operators.frames import local_frame
from blotter.schema import RESPONSE_COLUMNS, STORED_FACT_COLUMNS, to_ddl
from blotter.storage.files import unique_name

# A Tuesday.
NOW = datetime(2026, 6, 16, 18)


def ago(days=0, **timedelta_kwargs):
    return NOW - timedelta(days=days, **timedelta_kwargs)


def day(days_ago):
    return ago(days_ago).date()


def epoch_millis(timestamp):
    """Format a timestamp as epoch milliseconds, as returned by ArcGIS services."""
    return str((timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1))


def table(spark, columns, rows):
    """Build a DataFrame with the given columns, filling missing values with null."""
    rows = list(rows)
    assert all(row.keys() <= columns.keys() for row in rows)
    return local_frame(
        spark, to_ddl(columns), [[row.get(name) for name in columns] for row in rows]
    )


def facts(spark, *rows):
    """Build a fact table. Unless overridden, each row is a DC theft on the morning of `NOW`."""
    defaults = {
        "jurisdiction": "dc",
        "occurred_at": ago(hours=8),
        "offense_raw": "THEFT/OTHER",
        "offense_category": "property",
        "severity_weight": 3,
        "loaded_at": NOW,
    }
    keys = (
        {"incident_key": f"k{i:04d}", "source_incident_id": str(i)}
        for i in range(len(rows))
    )
    return table(
        spark,
        STORED_FACT_COLUMNS,
        (defaults | key | row for key, row in zip(keys, rows, strict=True)),
    )


def raw(spark, feed, *rows):
    """Build a feed's raw table. Rows default to yesterday's batch."""
    batch_rows = ({"extracted_at": ago(1)} | row for row in rows)
    return table(
        spark,
        feed.raw_columns,
        ({"extract_date": row["extracted_at"].date()} | row for row in batch_rows),
    )


def responses(spark, *rows):
    """Build a table of recorded responses in attempt order. Bodies other than str or None are serialized to JSON."""
    defaults = {
        "run_id": 1,
        "endpoint": "current",
        "kind": "page",
        "page_offset": 0,
        "page_size": 10,
        "fetched_at": NOW,
    }

    def build_row(response_id, response):
        body = (
            response["body"]
            if isinstance(response["body"], str | None)
            else json.dumps(response["body"])
        )
        return defaults | response | {"response_id": response_id, "body": body}

    return table(
        spark,
        RESPONSE_COLUMNS,
        (build_row(*indexed_row) for indexed_row in enumerate(rows, 1)),
    )


def features(*records, geometry=None):
    """Build the response body for a page of ArcGIS features."""
    return {
        "features": [{"attributes": record, "geometry": geometry} for record in records]
    }


def evaluate(spark, column_fn, sql_type, inputs):
    """Apply a column function and return a mapping from each input to its result."""
    df = local_frame(spark, f"input {sql_type}", [[value] for value in inputs])
    return dict(df.select("input", column_fn(col("input"))).collect())


def collect_sorted(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df, column):
    """Collect the values of one column in ascending order."""
    return [value for (value,) in collect_sorted(df, column)]


def collect_plan_metrics(df, metric):
    """Execute a DataFrame and return a metric from each plan node that reports it. Requires AQE to be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    metric_values = []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.metrics().contains(metric):
            metric_values.append(node.metrics().apply(metric).value())
    return metric_values


def sum_stage_metric(spark, metric, action):
    """Call `action` and sum a metric such as `inputRecords` over the Spark stages it triggers."""
    sc = spark.sparkContext
    tag = unique_name("measured")
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(tag)
    stages = filter(
        tracker.getStageInfo,
        {stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds},
    )
    return sum(
        getattr(scala_sc.statusStore().lastStageAttempt(stage), metric)()
        for stage in stages
    )
