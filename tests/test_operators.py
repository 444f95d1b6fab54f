"""Tests for the generic operators against plain Python reference results, using skewed data."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, transform

from blotter.operators.best_match import ROWS_PER_BUCKET, find_best_matches
from blotter.operators.components import connected_components
from blotter.operators.documents import (
    as_written,
    is_json,
    protect_number_literals,
    with_parsed_json,
)
from blotter.operators.frames import local_frame
from blotter.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_group_attributes,
    join_many_to_many,
    semi_join,
    anti_join,
    salted_join,
)
from blotter.operators.ranking import rank_within_groups
from blotter.operators.screening import split_by_bloom_filter
from tests.builders import evaluate, collect_sorted, values


def test_ranks_groups_that_span_partitions(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaaabc"), rng.randrange(1, 9), row_id) for row_id in range(600)
    ]
    expected = []
    for group in "abc":
        members = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        running_sums = list(accumulate(weight for _, weight, _ in members))
        expected += [
            (*row, i + 1, len(members), running_sums[i], running_sums[-1])
            for i, row in enumerate(members)
        ]

    df = local_frame(spark, "team string, score int, id int", rows)
    assert collect_sorted(
        rank_within_groups(df, ["team"], [desc("score"), "id"], weight="score")
    ) == sorted(expected)


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000", True), ("10", False)])
def test_group_attributes_are_broadcast_only_within_limit(
    spark, as_if_large, configure, capsys, limit, is_broadcast
):
    configure({BROADCAST_LIMIT_SETTING: limit})
    keys = ["hot"] * 50 + ["cold", "absent", None]
    names = {"hot": "H", "cold": "C", "unused": "U"}
    members_df = local_frame(spark, "id int, key string", enumerate(keys))
    joined_df = join_group_attributes(
        members_df,
        local_frame(spark, "key string, name string", names.items()),
        ["key"],
        ["id"],
    )

    assert collect_sorted(joined_df, "id", "name") == [
        (row_id, names.get(key)) for row_id, key in enumerate(keys)
    ]
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_many_to_many_join_spreads_hot_key_across_partitions(spark, as_if_large):
    rows = list(enumerate(["hot"] * 40 + ["cold"] * 2))
    left_df = local_frame(spark, "one int, key string", rows)
    right_df = local_frame(spark, "other int, key string", rows)
    joined_df = join_many_to_many(left_df, right_df, ["key"], ["one"], rows_per_salt=5)

    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.one, row.other) for row in actual) == [
        (a, b) for a, x in rows for b, y in rows if x == y
    ]
    assert len({row.task for row in actual if row.key == "hot"}) > 1


def test_salted_left_join_keeps_each_row_once(spark, as_if_large):
    keys = ["hot"] * 30 + ["hot and absent"] * 30 + ["cold", "absent", None]
    names = {"hot": "H", "cold": "C"}
    left_df = local_frame(spark, "id int, key string", enumerate(keys))
    right_df = local_frame(spark, "key string, name string", names.items())
    joined_df = salted_join(
        left_df,
        right_df,
        left_df.groupBy("key").count(),
        ["id"],
        "left",
        rows_per_salt=2,
    )
    assert collect_sorted(joined_df, "id", "name") == [
        (row_id, names.get(key)) for row_id, key in enumerate(keys)
    ]


def test_semi_and_anti_joins_are_null_safe(spark):
    df = local_frame(spark, "key int", [[1], [2], [None]])
    keys_df = local_frame(spark, "key int", [[None], [1]])
    assert values(semi_join(df, keys_df, ["key"]), "key") == [None, 1]
    assert values(anti_join(df, keys_df, ["key"]), "key") == [2]


def test_connected_components_handles_long_chain_star_and_self_loop(spark, as_if_large):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (5000, 5000),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted(
        connected_components(local_frame(spark, "node bigint, neighbor bigint", edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(300)),
        list(range(1000, 1200)),
        [5000],
    ]


def test_parses_only_well_formed_json_matching_schema(spark):
    # Synthetic, deliberately invalid input.
    invalid = [
        None,
        "",
        "[{}",
        "[{}] trailing",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '{"a": "1"}',
        "[1]",
        "<html>",
    ]
    bodies_df = local_frame(
        spark, "body string", [[body] for body in [' [{"a": "1"}] ', "[]", *invalid]]
    )
    parsed = dict(
        with_parsed_json(bodies_df, col("body"), "array<map<string, string>>").collect()
    )
    assert parsed == {
        ' [{"a": "1"}] ': [{"a": "1"}],
        "[]": [],
        **dict.fromkeys(invalid),
    }


def test_json_parsing_preserves_number_literals(spark):
    literals = [
        "1700000000000.0",
        "38.90",
        "-0",
        "-0.0",
        "1e3",
        "0.00001",
        "123" * 9,
        "-77.123456789012",
    ]
    body_df = local_frame(
        spark, "body string", [[f'[{", ".join(literals)}, "say \\"1.50\\""]']]
    )
    parsed_df = with_parsed_json(
        body_df, protect_number_literals(col("body")), "array<string>"
    )
    (content,) = parsed_df.select(transform("content", as_written)).first()
    assert content == [*literals, 'say "1.50"']


def test_is_json_allows_only_whitespace_after_value(spark):
    # Deliberately malformed JSON.
    invalid = [
        None,
        "",
        '[1],"x":1',
        '[1],"content":[2]',
        '[1]},"x":{"y":1',
        "[1]}}",
        "[1] [2]",
        "[1],",
        "nul",
        "'a'",
    ]
    valid = ["null", " 1.50\n", '"text"', '{"a": 1, "a": [2]}']
    assert evaluate(spark, is_json, "string", invalid + valid) == {
        text: text in valid for text in invalid + valid
    }


def test_best_matches_agree_with_brute_force(spark):
    rng = random.Random(3)
    weights = {"tags": 30, "colors": 10, "shape": 40}

    def generate_attributes(keys):
        arrays = (rng.sample("abcdefghijkl", rng.randrange(3)) for _ in range(2))
        return rng.choice(["hot"] * 6 + keys), *arrays, rng.choice([None, *range(20)])

    candidates = [
        (name, *generate_attributes(["cold", "unasked", None]))
        for name in rng.sample(range(1000), 120)
    ]
    probes = [
        (probe_id, *generate_attributes(["cold", "unknown", None]), rng.random() < 0.5)
        for probe_id in range(400)
    ]
    expected = []
    for probe_id, key, tags, colors, shape, is_strict in probes:
        pairs = []
        for (
            name,
            candidate_key,
            candidate_tags,
            candidate_colors,
            candidate_shape,
        ) in candidates:
            overlaps = [
                set(tags) & set(candidate_tags),
                set(colors) & set(candidate_colors),
                {shape} & {candidate_shape} - {None},
            ]
            if key and key == candidate_key and (overlaps[0] or not is_strict):
                pairs.append(
                    (
                        -sum(
                            weight
                            for weight, overlap in zip(
                                weights.values(), overlaps, strict=True
                            )
                            if overlap
                        ),
                        name,
                    )
                )
        expected += [
            (probe_id, key, name, -negated_score)
            for negated_score, name in sorted(pairs)[:1]
        ]

    common_schema = "key string, tags array<string>, colors array<string>, shape int"
    probes_df = local_frame(
        spark, f"number int, {common_schema}, is_strict boolean", probes
    )
    candidates_df = local_frame(spark, f"name int, {common_schema}", candidates)
    for row_count in (0, 100 * ROWS_PER_BUCKET):
        assert (
            collect_sorted(
                find_best_matches(
                    probes_df,
                    candidates_df,
                    ["key"],
                    weights,
                    "tags",
                    "name",
                    row_count,
                )
            )
            == expected
        )


@pytest.mark.parametrize(
    ("limit", "most_passing"), [(2**20, 1100), (1000, 2000), (-1, 4000)]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, configure, limit, most_passing
):
    configure({BROADCAST_LIMIT_SETTING: str(limit)})
    df = spark.range(4000).selectExpr("id", "nullif(id % 2000, 0) AS key")
    candidates, unmatched = (
        collect_sorted(split_df, "id")
        for split_df in split_by_bloom_filter(df, df.filter("id < 500"), ["key"])
    )

    assert sorted(candidates + unmatched) == [(row_id,) for row_id in range(4000)]
    assert all(row_id % 2000 >= 500 for (row_id,) in unmatched)
    assert len(candidates) <= most_passing


@pytest.mark.parametrize(
    "known", [[], [None, 1, 1, 2]], ids=["no keys", "null and repeated keys"]
)
def test_bloom_filter_split_evaluates_keys_once(spark, known):
    evaluation_count = spark.sparkContext.accumulator(0)

    def count_evaluation(key):
        evaluation_count.add(1)
        return (key,)

    keys_df = (
        spark.sparkContext.parallelize(known, 2).map(count_evaluation).toDF("key int")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        local_frame(spark, "key int", [[None], [1], [1], [3]]), keys_df, ["key"]
    )

    assert collect_sorted(candidates_df) == [
        (key,) for key in (None, 1, 1) if key in known
    ]
    assert collect_sorted(candidates_df.union(unmatched_df)) == [
        (None,),
        (1,),
        (1,),
        (3,),
    ]
    assert evaluation_count.value == len(known)
