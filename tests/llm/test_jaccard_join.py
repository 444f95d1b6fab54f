"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import jaccard_join, ragged
from blotter.llm.jaccard_join import drop_near_duplicates, find_similarity_groups
from blotter.llm.pigeonhole import SizeBands, allocate_lookups, find_similar_sets
from blotter.llm.postings import find_shared_postings
from blotter.llm.shingles import ShingleSets
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def similar_pairs(sets, threshold):
    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if sets[i]
        and len(sets[i] & sets[j]) >= Fraction(str(threshold)) * len(sets[i] | sets[j])
    ]


def expected_groups(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    pairs, component_ids = similar_pairs(sets, threshold), list(range(len(texts)))
    for pair in pairs:
        merged_ids = {component_ids[member] for member in pair}
        component_ids = [
            min(merged_ids) if label in merged_ids else label for label in component_ids
        ]
    return [
        (n, len(sets[n]), component_ids[n], sum(n in pair for pair in pairs))
        for n in range(len(texts))
    ]


def generate_variants(seed, num_words, num_variants, most_edits):
    """Yield copies of one text, each with up to `most_edits` word substitutions, deletions or insertions."""
    rng = random.Random(seed)
    original = split_words(generate_text(seed, num_words))
    for _ in range(num_variants):
        edited = list(original)
        for _ in range(rng.randint(0, most_edits)):
            pos = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[pos : pos + rng.randint(0, 1)] = [
                f"new{rng.randrange(50)}"
            ] * rng.randint(0, 1)
        yield " ".join(edited)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_filter_finds_each_similar_pair_exactly_once(threshold):
    rng = random.Random(1)
    sizes = [size for size in (1, 2, 4, 9, 10, 17, 27, 40, 62, 93) for _ in range(25)]
    sets = [
        set(
            rng.sample(
                range(size + size // 6 + 2), size + rng.randint(0, size // 8 + 1)
            )
        )
        for size in sizes
    ]
    tokens = [np.sort(ragged.mix64(np.array(list(members)) + 1)) for members in sets]
    shingle_sets = ShingleSets(np.concatenate(tokens), np.array([len(s) for s in sets]))
    bands = SizeBands(threshold)

    row_indices, band_ids = bands.memberships(shingle_sets.sizes)
    actual_pairs = []
    for band in set(band_ids.tolist()):
        members = row_indices[band_ids == band]
        for probe, matches in find_similar_sets(
            shingle_sets.take(members), band, bands, len(members)
        ):
            actual_pairs += [(members[match], members[probe]) for match in matches]
    assert sorted(actual_pairs) == similar_pairs(sets, threshold)


def test_lookup_allocation_minimizes_cost():
    equal_costs = np.array([[900, 0, 1, 6]] * 3)
    deletion_costs = np.array([[0, 2, 50, 0]] * 3)
    levels = allocate_lookups(equal_costs, deletion_costs, np.array([1, 3, 5]))
    assert levels.tolist() == [[0, 1, 0, 0], [0, 2, 1, 0], [0, 2, 1, 2]]


def test_finds_shared_signatures_across_partitions(spark):
    def build_postings(batch):
        owner_ids = batch["id"].to_numpy()
        hot_keys = np.zeros_like(owner_ids)
        paired_keys = 1 + owner_ids % 500
        unique_keys = 1000 + owner_ids
        return np.concatenate(
            [hot_keys, paired_keys, unique_keys, unique_keys]
        ), np.tile(owner_ids, 4)

    df = spark.range(1000, numPartitions=5).selectExpr("id", "'' AS text")
    actual = set(
        collect_sorted(
            find_shared_postings(df, build_postings, 4000), "signature", "owner"
        )
    )
    assert actual == {
        (signature, owner)
        for owner in range(1000)
        for signature in (0, 1 + owner % 500)
    }


@pytest.mark.parametrize(
    ("width", "threshold", "count_links"),
    [(3, 0.9, True), (3, 0.9, False), (5, 0.8, False)],
)
def test_groups_spanning_many_cells_match_brute_force(
    spark, as_if_large, monkeypatch, width, threshold, count_links
):
    monkeypatch.setattr(jaccard_join, "_MAX_MEAN_VISITS", 0)
    monkeypatch.setattr(
        jaccard_join, "_in_clans", second_pass := Mock(wraps=jaccard_join._in_clans)
    )
    chain_words = split_words(generate_text("chain", 200))
    shared_prefix = generate_text("passage", 60)
    texts = [
        *generate_variants("hot", 120, 110, most_edits=4),
        *(
            text
            for length in (4, 12, 28, 41, 63, 400)
            for text in generate_variants(length, length, 10, length // 30 + 1)
        ),
        *(" ".join(chain_words[i : i + 100]) for i in range(0, 100, 4)),
        *(f"{shared_prefix} {generate_text(seed, seed)}" for seed in range(40)),
        *["Same Words", "same\twords ", "SAME WORDS TOO", "É", "é"],
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(2).shuffle(texts)
    groups_df = find_similarity_groups(
        documents(spark, *texts).repartition(3), width, threshold, 1200, count_links
    )
    columns = ["doc_id", "n_shingles", "component_id", *["n_links"] * count_links]
    assert collect_sorted(groups_df, *columns) == [
        row[: len(columns)] for row in expected_groups(texts, width, threshold)
    ]
    assert second_pass.called != count_links


def test_keeps_one_row_per_group_with_null_or_duplicate_ids_and_conflicting_columns(
    spark,
):
    long_text = generate_text(1, 150_000)
    short_text = generate_text(2, 60)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, long_text),
        (7, short_text),
        (7, short_text),
        (7, "unrelated"),
    ]
    rows += [(None, "no id"), (None, "NO ID"), (8, None), (8, None)]
    docs = with_conflicting_columns(
        documents(spark, *({"doc_id": n, "text": text} for n, text in rows)),
        "n_links",
        "digest",
    )
    deduplicated_df = drop_near_duplicates(docs, find_similarity_groups(docs))

    assert deduplicated_df.dtypes == docs.dtypes
    actual = [
        (doc_id, text and text.lower())
        for doc_id, text in collect_sorted(deduplicated_df, "doc_id", "text")
    ]
    same_id_rows = sorted([(7, short_text), (7, "unrelated")])
    assert actual == [
        (None, "no id"),
        (3, f"{long_text} more"),
        *same_id_rows,
        (8, None),
        (8, None),
    ]


def test_similarity_threshold_is_inclusive():
    sets = ShingleSets.of(
        pa.array(["a b c d e f g h i", "a b c d e f g h i j", "a b c d e f g h"]), 1
    )
    bands = SizeBands(0.9)
    (result,) = find_similar_sets(
        sets, int(np.searchsorted(bands.tops, 9)), bands, indexed=3
    )
    assert (result[0], result[1].tolist()) == (1, [0])


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(documents(spark)).isEmpty()
