"""Tests for source mixing: targets, apportionment and block selection."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blotter.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from blotter.llm.mixing import materialize_mix, plan_mix, source_names, words_taken
from tests.builders import collect_sorted, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_shuffles,
    with_conflicting_columns,
    split_words,
)

WEIGHTS = {"hot": 1, "small": 4, "É": 2, None: 1}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    counts = {"hot": 300, "small": 10, "É": 120, None: 50, "unweighted": 5}
    rows = [
        {"source": name, "text": "w " * rng.randint(1, 200)}
        for name, n in counts.items()
        for _ in range(n)
    ]
    return documents(spark, *rows, {"source": "hot", "text": "w " * 9000})


def test_sainte_lague_matches_sequential_highest_quotient_allocation():
    votes = [53, 24, 24, 0, 3, 1]
    caps = [20, 99, 99, 99, 99, 99]
    seats = [0] * len(votes)
    for total_seats in range(150):
        assert (
            allocate_sainte_lague(
                np.array(votes, float), total_seats, np.array(caps)
            ).tolist()
            == seats
        )
        eligible_parties = (
            party for party in range(len(votes)) if seats[party] < caps[party]
        )
        seats[
            max(
                eligible_parties,
                key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
            )
        ] += 1


def test_redistributes_excess_until_no_share_exceeds_its_cap():
    assert allocate_capped_shares(120, [1, 2, 3, 0], [300, 45, 30, 9]) == [
        45,
        45,
        30,
        0,
    ]
    assert allocate_capped_shares(120, [1, 1], [10, 0]) == [10, 0]


def test_sources_and_shards_are_within_tolerance_of_targets(docs, as_if_large):
    plan = (
        plan_mix(docs, WEIGHTS, block_words=10, shard_words=5000)
        .withColumn("taken", words_taken())
        .collect()
    )
    targets = {row.source: row.target for row in plan}
    total = sum(row.size for row in plan)
    small_size = sum(row.size for row in plan if row.source == "small")
    unit_share = (total - 3 * small_size) / 4
    assert targets == {
        "small": 3 * small_size,
        "hot": unit_share,
        "É": 2 * unit_share,
        None: unit_share,
        "unweighted": 0,
    }

    quotas = Counter()
    for row in plan:
        assert all(
            0 <= span.start < span.start + span.words <= row.size for span in row.spans
        )
        assert row.taken <= 3 * row.size
        for span in row.spans:
            quotas[span.shard, row.source] += span.words
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in plan if row.source == source) - target) <= 10
        )
        assert (
            sum(row.taken % row.size > 0 for row in plan if row.source == source) <= 1
        )
    for shard in range(total // 5000):
        assert sum(quotas[shard, source] for source in targets) == 5000
        assert all(quotas[shard, source] % 10 == 0 for source in targets)
        assert all(
            abs(quotas[shard, source] - 5000 * target / total) <= 20
            for source, target in targets.items()
        )


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def collect_sample(df, seed):
        return collect_sorted(plan_mix(df, WEIGHTS, seed=seed), "doc_id", words_taken())

    assert (
        collect_sample(docs.repartition(5), seed=1)
        == collect_sample(docs, seed=1)
        != collect_sample(docs, seed=2)
    )


@pytest.mark.parametrize(("budget", "is_large"), [(0.4, False), (1.7, True)])
def test_repeat_counts_match_plan_when_cutoff_falls_among_duplicate_rows(
    request, docs, budget, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    duplicates = [{"doc_id": -1, "source": "copies", "text": "w " * 100}] * 250
    docs = docs.union(documents(docs.sparkSession, *duplicates))
    plan = plan_mix(docs, WEIGHTS | {"copies": 1}, budget=budget, seed=2**40)
    repeat_counts = collect_sorted(
        plan.filter("size > 0"),
        "doc_id",
        F.round(words_taken() / col("size")).cast("int"),
    )

    assert len({count for doc_id, count in repeat_counts if doc_id == -1}) == 2
    assert values(materialize_mix(docs, plan), "doc_id") == [
        doc_id for doc_id, count in repeat_counts for _ in range(count)
    ]


def test_materializes_mix_without_shuffle(docs, as_if_large):
    assert not find_shuffles(materialize_mix(docs, plan_mix(docs, WEIGHTS)))


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    duplicates = [{"doc_id": None, "source": None, "text": "two words"}] * 2
    docs = with_conflicting_columns(
        documents(spark, *EDGE_CASE_TEXTS, "w " * 500_000, *duplicates),
        "size",
        "target",
        "position",
    )
    plan = plan_mix(docs, {"site": 0, None: 1})

    assert source_names(docs) == ["site", None]
    expected_sizes = [
        (None, 2),
        (None, 2),
        *enumerate([*(len(split_words(text)) for text in EDGE_CASE_TEXTS), 500_000]),
    ]
    assert collect_sorted(plan, "doc_id", "size") == expected_sizes
    mixed_df = materialize_mix(docs, plan)
    assert (mixed_df.dtypes, collect_sorted(mixed_df, "text")) == (
        docs.dtypes,
        [("two words",)] * 6,
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_samples_nothing_when_input_has_no_words(spark, texts):
    assert collect_sorted(
        plan_mix(documents(spark, *texts), {"site": 1}), "target", words_taken()
    ) == [(0, 0)] * len(texts)
