"""Exact Jaccard self-join on word shingles, using the partition filter in `pigeonhole`.

The pigeonhole principle is applied in three stages to progressively fewer sets, without materializing document pairs:

1. Identical sets are deduplicated. A set with enough unique segment subsets cannot have a match and is pruned.
   This resolves most of a corpus from signatures alone.
2. The remaining sets are sorted so that likely matches are adjacent, then partitioned into cells of bounded size.
   Each set looks up the segments with the lowest fan-out to later cells, and is sent to those cells as a probe.
3. Each task indexes one cell's subsets and their one-deletion neighborhoods, probes the index with the cell's own sets
   and a bounded batch from other cells, and verifies each candidate. It returns a link count and one edge per set.

A very large cluster of near-duplicates spans many cells, so all-to-all probing must be avoided. If there would be too
many probes, a subset that occurs in many cells is first looked up in only one, which connects most of the cluster.
A second pass then runs all lookups but skips the cells of a set's own component. The cost remains quadratic, though
distributed over many tasks, for a very large group of unconnected texts just below the similarity threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from blotter.llm.columns import with_row_key, sanitize_text, with_analysis
from blotter.llm.jaccard_tasks import PROFILE_COLUMNS, JoinTasks
from blotter.llm.pigeonhole import SizeBands
from blotter.llm.postings import find_shared_postings
from blotter.operators.components import connected_components
from blotter.operators.joins import (
    join_group_attributes,
    broadcast_if_small,
    broadcast_with_stats,
)
from blotter.operators.ranking import weighted_mode, rank_within_groups
from blotter.storage.scratch import checkpoint, checkpoint_measured, staged

# Added to each set's shingle count to get its weight, which bounds the number of tiny sets in a cell.
_SET_OVERHEAD = 100

# Two passes are cheaper than one if the average set would probe more cells than this. In the first pass, a
# subset that occurs in more than `_MAX_CELL_FANOUT` cells is looked up only in the last of them.
_MAX_MEAN_VISITS = 3
_MAX_CELL_FANOUT = 8

# A cell ID packs `band`, `clan` (cluster ID) and the cell's index in the cluster. The last two use this many bits each.
_CELL_BITS = 28

_RESIDENT_KEY = ["node", "band"]


def find_similarity_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    cell_shingles: int = 250_000,
    count_links: bool = False,
) -> DataFrame:
    """Link all documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Returns per input row: `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in its connected component),
    `is_linked`, `is_first` (whether the row supplies the component ID) and `row_key`. `count_links` adds `n_links`,
    the number of other rows it is linked to; this requires verifying every link, even within a component.
    `cell_shingles` bounds task memory and does not affect the result. Shingles are compared as 64-bit hashes.

    A null or blank text has no shingles and no links. Duplicate rows are linked to each other. Rows with a null
    `doc_id` are processed normally; `component_id` is null only if every `doc_id` in the component is null.
    """
    if width < 1:
        raise ValueError("a shingle must have at least one word")
    tasks = JoinTasks(width, SizeBands(threshold))
    texts = with_row_key(docs).select("row_key", "row.doc_id", "row.text")
    profiles = checkpoint(
        with_analysis(texts, PROFILE_COLUMNS, tasks.profiles).drop("text")
    )
    sets, metrics = checkpoint_measured(
        profiles.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "bands")
        .agg(
            F.min(struct(isnull("doc_id"), "doc_id", "row_key")).alias("first"),
            count("*").alias("copies"),
        )
        .withColumn("node", monotonically_increasing_id()),
        postings=F.sum(
            aggregate("bands.segments", lit(0.0), lambda acc, segments: acc + segments)
        ),
    )
    members = checkpoint(
        _find_candidate_members(texts, sets, tasks, metrics["postings"] or 0)
    )
    links, deferred_bands = _find_links(
        members.withColumn("clan", lit(0)), texts, tasks, cell_shingles, not count_links
    )
    if deferred_bands:
        clustered_members = _in_clans(
            members.filter(col("band").isin(deferred_bands)), links, cell_shingles
        )
        links = links.union(
            _find_links(
                clustered_members, texts, tasks, cell_shingles, may_defer=False
            )[0]
        )
    return join_group_attributes(
        profiles, _summarize_linked_sets(sets, links), ["digest"], spread_by=["row_key"]
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        *([zeroifnull("n_links").alias("n_links")] if count_links else []),
        isnotnull("first").alias("is_linked"),
        coalesce(col("first.row_key") == col("row_key"), lit(True)).alias("is_first"),
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the smallest `doc_id` (nulls last) in each component of `find_similarity_groups(docs)`."""
    linked_counts = groups.filter("is_linked").groupBy("row_key", "is_first").count()
    duplicate_keys, stats = broadcast_with_stats(
        linked_counts.filter("NOT is_first OR count > 1").drop("count"),
        repeated_firsts=count_if("is_first"),
    )
    keyed_docs = with_row_key(docs)
    deduplicated = keyed_docs.join(duplicate_keys, "row_key", "left_anti")
    if stats["repeated_firsts"]:
        # Identical rows share a key, so the anti join dropped every copy of a component's first row. Restore one.
        deduplicated = deduplicated.union(
            keyed_docs.join(
                duplicate_keys.filter("is_first"), "row_key", "left_semi"
            ).dropDuplicates(["row_key"])
        )
    return deduplicated.select("row.*")


def _find_candidate_members(
    texts: DataFrame, sets: DataFrame, tasks: JoinTasks, postings: float
) -> DataFrame:
    """Return the members that may have a match, with `leader` and `family` sort keys that co-locate likely matches.

    `leader` is the most frequent head of a member's shared posting lists, and `family` is that leader's own leader.
    """
    shared_counts = checkpoint(
        find_shared_postings(
            texts.select(sanitize_text()), tasks.member_postings, postings
        )
        .groupBy("owner", "leader")
        .count()
        .groupBy(col("owner").alias("member"))
        .agg(
            F.sum("count").alias("shared"),
            weighted_mode(col("leader"), col("count")).alias("leader"),
        )
    )
    weight = col("n_shingles") + _SET_OVERHEAD
    members = (
        sets.select(
            "node", "first.row_key", "copies", weight.alias("weight"), inline("bands")
        )
        .join(shared_counts, "member", "left")
        .filter(zeroifnull("shared") > col("spare"))
    )
    parent_leaders = shared_counts.selectExpr("member AS leader", "leader AS family")
    return join_group_attributes(
        members, parent_leaders, ["leader"], spread_by=["member"]
    )


def _in_clans(members: DataFrame, found: DataFrame, cell_shingles: int) -> DataFrame:
    """Assign a cluster ID (`clan`), by ascending weight, to known components larger than one cell. Others get 0."""
    labeled = checkpoint(members.join(_find_components(found), "node", "left"))
    large_components = (
        labeled.groupBy("band", "component")
        .agg(F.sum("weight").alias("total"))
        .filter(isnotnull("component") & (col("total") > cell_shingles))
        .withColumn(
            "clan",
            row_number().over(Window.partitionBy("band").orderBy("total", "component")),
        )
    )
    return join_group_attributes(
        labeled, large_components, ["band", "component"], spread_by=["node"]
    ).fillna(0, ["clan"])


def _find_links(
    members: DataFrame,
    texts: DataFrame,
    tasks: JoinTasks,
    cell_shingles: int,
    may_defer: bool,
) -> tuple[DataFrame, list[int]]:
    """Return the output of `JoinTasks.links` for all tiles, and the bands with lookups deferred to a second pass."""
    assignments, metrics = checkpoint_measured(
        _assign_cells(members, cell_shingles),
        postings=F.sum("segments"),
        weight=F.sum("weight"),
    )
    with_texts = texts.join(broadcast_if_small(assignments), "row_key").dropDuplicates(
        _RESIDENT_KEY
    )
    with staged(
        with_texts.withColumn("text", sanitize_text()).drop("row_key", "doc_id")
    ) as staged_members:
        index = checkpoint(
            find_shared_postings(
                staged_members.select("text", "band", "cell"),
                tasks.cell_postings,
                metrics["postings"] or 0,
            )
            .selectExpr("signature", "owner AS target")
            .distinct()
        )
        fanout = broadcast_if_small(_signature_fanout(index))
        is_high_fanout = col("cost") > _MAX_CELL_FANOUT
        lookups, fanout_metrics = checkpoint_measured(
            _build_lookups(staged_members, fanout, tasks),
            bands=collect_set(when(is_high_fanout, col("band"))),
            visits=F.sum(
                when(
                    is_high_fanout & col("is_dearest"), col("cost") / 2 * col("weight")
                )
            ),
        )
        should_defer = may_defer and (
            fanout_metrics["visits"] or 0
        ) > _MAX_MEAN_VISITS * (metrics["weight"] or 0)
        full_probes = _route_lookups(
            lookups.filter(~(is_high_fanout & should_defer)), index, fanout
        )
        partial_probes = lookups.filter(is_high_fanout & should_defer).selectExpr(
            *_RESIDENT_KEY, "weight", "last_target AS cell"
        )
        tiles = _assign_tiles(
            assignments, full_probes.union(partial_probes).distinct(), cell_shingles
        )
        links = (
            staged_members.select(*_RESIDENT_KEY, "copies", "text")
            .join(broadcast_if_small(tiles), _RESIDENT_KEY)
            .groupBy("cell", "batch")
            .applyInArrow(
                lambda tile: tasks.links(tile), "node bigint, hub bigint, links bigint"
            )
        )
        return checkpoint(links), fanout_metrics["bands"] if should_defer else []


def _assign_cells(members: DataFrame, cell_shingles: int) -> DataFrame:
    """Assign each member to one `cell` in its band and cluster. It probes only cells with IDs above its `horizon`."""
    cluster_start = shiftleft(shiftleft("band", _CELL_BITS) + col("clan"), _CELL_BITS)
    cell = cluster_start + floor(
        (col("running_weight") - col("weight")) / cell_shingles
    )
    probe_lower_bound = when(
        col("clan") > 0, cluster_start + (1 << _CELL_BITS) - 1
    ).otherwise(cell)
    return rank_within_groups(
        members, ["band", "clan"], ["family", "leader", "node"], weight="weight"
    ).select(
        *_RESIDENT_KEY,
        "row_key",
        "copies",
        "weight",
        "segments",
        "lookups",
        cell.alias("cell"),
        probe_lower_bound.alias("horizon"),
    )


def _signature_fanout(index: DataFrame) -> DataFrame:
    """Return each signature's cell count (`cost`), highest cell ID (`last_target`) and cell set hash (`route`)."""
    return index.groupBy("signature").agg(
        count("*").alias("cost"),
        F.max("target").alias("last_target"),
        bit_xor(xxhash64("target")).alias("route"),
    )


def _build_lookups(
    staged_members: DataFrame, fanout: DataFrame, tasks: JoinTasks
) -> DataFrame:
    """Select the subset signatures that each member looks up in cells above its `horizon`."""
    cost_desc_window = Window.partitionBy(*_RESIDENT_KEY).orderBy(
        desc("cost"), "signature"
    )
    probe_inputs = staged_members.selectExpr(
        *_RESIDENT_KEY, "horizon", "weight", "segments - lookups AS skips", "text"
    )
    return (
        probe_inputs.mapInArrow(
            tasks.signatures,
            f"{probe_inputs.drop('text').schema.toDDL()}, signatures array<bigint>",
        )
        .select(
            *_RESIDENT_KEY,
            "horizon",
            "weight",
            "skips",
            explode("signatures").alias("signature"),
        )
        .join(fanout, "signature")
        .filter("last_target > horizon")
        .withColumn("place", row_number().over(cost_desc_window))
        .filter("place > skips")
        .selectExpr("* EXCEPT (place, skips)", "place = skips + 1 AS is_dearest")
    )


def _route_lookups(
    lookups: DataFrame, index: DataFrame, fanout: DataFrame
) -> DataFrame:
    """Resolve lookups to target cells. Most of a set's lookups share targets, so routes are deduplicated first."""
    route_targets = index.join(fanout, "signature").select("route", "target").distinct()
    routes = lookups.select(*_RESIDENT_KEY, "weight", "horizon", "route").distinct()
    return (
        routes.join(route_targets, "route")
        .filter("target > horizon")
        .selectExpr(*_RESIDENT_KEY, "weight", "target AS cell")
    )


def _assign_tiles(
    assignments: DataFrame, visits: DataFrame, cell_shingles: int
) -> DataFrame:
    """Assign members to (`cell`, `batch`) tiles. Probes are batched, and a cell's own members are copied to each batch."""
    visits = checkpoint(visits)
    batch_counts = broadcast_if_small(
        visits.groupBy("cell").agg(
            ceil(F.sum("weight") / cell_shingles).alias("batches")
        )
    )
    probe_side = visits.join(batch_counts, "cell").withColumn(
        "batch", pmod(xxhash64("node"), "batches")
    )
    batch_ids = explode(sequence(lit(0), coalesce("batches", lit(1)) - 1))
    build_side = assignments.join(batch_counts, "cell", "left").withColumn(
        "batch", batch_ids
    )
    tile_columns = [*_RESIDENT_KEY, "cell", "batch"]
    return build_side.select(*tile_columns, lit(False).alias("is_visitor")).union(
        probe_side.select(*tile_columns, lit(True))
    )


def _find_components(found: DataFrame) -> DataFrame:
    """Compute the connected components of the links.

    Edges are partitioned by their first endpoint. Putting `hub` first keeps each tile's star subgraphs from being
    split across partitions, so they merge in one step.
    """
    return connected_components(found.selectExpr("hub AS node", "node AS neighbor"))


def _summarize_linked_sets(sets: DataFrame, found: DataFrame) -> DataFrame:
    """Return `n_links` and the component's `first` row for each `digest` with at least one link."""
    components = _find_components(found)
    linked_sets = checkpoint(
        sets.join(
            found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .select(
            "digest",
            "first",
            coalesce("component", "node").alias("component"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    representatives = linked_sets.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return join_group_attributes(
        linked_sets.drop("first"), representatives, ["component"], spread_by=["digest"]
    ).drop("component")
