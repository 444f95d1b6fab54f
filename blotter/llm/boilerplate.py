"""Remove lines that a site repeats across many pages, such as menus, footers and notices.

Line frequency is computed per site, so a sentence that is a footer on one site is kept as content on another.
Only built-in Spark functions are used, and lines are shuffled as hashes.

A site's boilerplate line count is at most its average lines per page divided by `max_ratio`, regardless of page count.
If the lists for all sites are small enough to broadcast, pages are cleaned without being shuffled. Otherwise, lines
are matched to the lists with a salted join and the texts are shuffled once. Both strategies give the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    broadcast,
    btrim,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    get,
    isnull,
    lit,
    lower,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    try_parse_url,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.llm.columns import other_columns
from blotter.operators.frames import computed_once
from blotter.operators.joins import (
    join_group_attributes,
    broadcast_with_stats,
    can_broadcast,
)

MAX_RATIO = 0.01

# On a small site every line has a high ratio, so boilerplate must also appear on at least this many pages.
MIN_PAGES = 3

# The broadcast strategy attaches the host's full boilerplate list to every page. That is not worth the cost if the
# average boilerplate line appears on less than this fraction of the pages.
_MIN_BROADCAST_RATIO = 0.001

# Spark array lookups are linear scans, so each host's list is split into this many hash buckets.
_LIST_BUCKETS = 256

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of the host's pages and on at least `min_pages`.

    Adds `n_lines` (before removal) and `n_removed`. Lines are split on line feeds and trimmed before comparison.
    A line is counted at most once per page, and lines with a ratio of exactly `max_ratio` are kept. Blank lines are
    always kept. Every row counts as a page, including duplicates, and rows with a null host are treated as one host.
    A null text stays null and has zero lines; a page containing only boilerplate ends up with an empty text.
    """
    passthrough_columns = [
        f"row.{name}" for name in other_columns(docs, ["n_lines", "n_removed"])
    ]
    return _strip_boilerplate_lines(docs, host, max_ratio, min_pages).select(
        *passthrough_columns, "n_lines", "n_removed"
    )


def remove_boilerplate_without_counts(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Like `remove_boilerplate`, but omit the counts and return exactly the columns of `docs`, regardless of name."""
    return _strip_boilerplate_lines(docs, host, max_ratio, min_pages).select("row.*")


def _strip_boilerplate_lines(
    docs: DataFrame, host: Column | str, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each document as a `row` struct with cleaned text, plus `n_lines` and `n_removed`."""
    host = col(host) if isinstance(host, str) else host
    # Wrap the host in a struct to make the join key null-safe.
    pages = docs.select(
        struct(host.alias("name")).alias("host"),
        "doc_id",
        "text",
        struct("*").alias("row"),
    )
    frequent, stats = broadcast_with_stats(
        _find_frequent_lines(pages, max_ratio, min_pages),
        ratio=F.sum("line_pages") / F.sum("host_pages"),
    )
    use_broadcast = (
        can_broadcast(frequent, stats["bytes"] or 0)
        and (stats["ratio"] or 1) >= _MIN_BROADCAST_RATIO
    )
    mark_lines = _mark_lines_by_broadcast if use_broadcast else _mark_lines_by_join
    marked_pages = computed_once(
        mark_lines(pages, frequent), {"lines": split("row.text", "\n")}
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned_text = array_join(
        transform(retained_indices, lambda line_no: get("lines", line_no)), "\n"
    )
    text = when(array_size("removed") > 0, cleaned_text).otherwise(col("row.text"))
    return marked_pages.select(
        col("row").withField("text", text).alias("row"),
        zeroifnull(array_size("lines")).cast("bigint").alias("n_lines"),
        zeroifnull(array_size("removed")).cast("bigint").alias("n_removed"),
    )


def _mark_lines_by_broadcast(pages: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return each `row` with its boilerplate line numbers in `removed`, using a broadcast per-host lookup."""

    def bucket_id(line_hash: Column) -> Column:
        return pmod(line_hash, _LIST_BUCKETS)

    def line_no_if_boilerplate(line_hash: Column, line_no: Column) -> Column:
        return when(
            array_contains(try_element_at("listed", bucket_id(line_hash)), line_hash),
            line_no,
        )

    boilerplate_by_host = (
        frequent.groupBy("host", bucket_id(col("line")).alias("bucket"))
        .agg(collect_list("line").alias("lines"))
        .groupBy("host")
        .agg(map_from_entries(collect_list(struct("bucket", "lines"))).alias("listed"))
    )
    removed_indices = array_compact(transform(_line_hashes(), line_no_if_boilerplate))
    return pages.join(broadcast(boilerplate_by_host), "host", "left").select(
        "row", removed_indices.alias("removed")
    )


def _mark_lines_by_join(pages: DataFrame, frequent: DataFrame) -> DataFrame:
    """Like `_mark_lines_by_broadcast`, but for lists of any size. `removed` is null instead of empty."""
    boilerplate_lines = frequent.select(
        "host", "line", lit(True).alias("is_boilerplate")
    )
    removals = (
        join_group_attributes(
            _explode_line_hashes(pages),
            boilerplate_lines,
            ["host", "line"],
            spread_by=["page"],
        )
        .filter("is_boilerplate")
        .groupBy("page")
        .agg(collect_set("line_no").alias("removed"))
    )
    return (
        pages.select(_page_key().alias("page"), "row")
        .join(removals, "page", "left")
        .select("row", "removed")
    )


def _page_key() -> Column:
    """Build a join key shared only by pages with the same removals. `doc_id` prevents skew from duplicate texts."""
    return concat_ws(":", "doc_id", xxhash64(isnull("host.name"), "host.name", "text"))


def _line_hashes() -> Column:
    """Hash each trimmed line of `text`. Blank lines map to null."""
    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _explode_line_hashes(pages: DataFrame) -> DataFrame:
    """Return one row per non-blank line: `host`, `page`, `line_no` and the hash `line`."""
    keyed = computed_once(pages, {"page": _page_key(), "lines": _line_hashes()})
    return keyed.select(
        "host", "page", posexplode("lines").alias("line_no", "line")
    ).filter("line IS NOT NULL")


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the boilerplate lines: `host`, `line`, `line_pages` and `host_pages`. Counts are combined map-side."""
    repeated_lines = (
        pages.select("host", explode(array_distinct(_line_hashes())).alias("line"))
        .filter("line IS NOT NULL")
        .groupBy("host", "line")
        .agg(count("*").alias("line_pages"))
        .filter(col("line_pages") >= min_pages)
    )
    host_totals = pages.groupBy("host").agg(count("*").alias("host_pages"))
    line_counts = join_group_attributes(
        repeated_lines, host_totals, ["host"], spread_by=["line"]
    )
    return line_counts.filter(col("line_pages") / col("host_pages") > max_ratio)
