"""Tests for Order MinHash: agreement with a reference implementation and sensitivity to edits."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import ragged
from blotter.llm.fingerprints import (
    OrderMinHash,
    add_fingerprints,
    fingerprint_similarity,
)
from blotter.operators.frames import local_frame
from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def hash_int(value):
    return int(ragged.mix64(np.array([value % 2**64], np.uint64))[0])


def reference_fingerprint(text, sketch):
    kmer_counts, slots = Counter(), defaultdict(list)
    for end in range(1, len(text) + 1):
        kmer_hash = 0
        for character in text[max(end - sketch.kmer_length, 0) : end]:
            kmer_hash = (
                (kmer_hash + ord(character) + 1) * int(ragged.GOLDEN_GAMMA) % 2**64
            )
        occurrence_hash = hash_int(
            (kmer_hash >> 32 << 32) + kmer_counts[kmer_hash >> 32]
        )
        kmer_counts[kmer_hash >> 32] += 1
        slots[occurrence_hash % 2**32 * sketch.slots >> 32].append(
            (occurrence_hash, end)
        )

    def hash_slot(entries):
        value = 0
        for occurrence_hash, _ in sorted(
            sorted(entries)[: sketch.selected], key=lambda entry: entry[1]
        ):
            value = hash_int(value + occurrence_hash)
        for _ in range(sketch.selected - len(entries)):
            value = hash_int(value)
        return value % 0xFFFF + 1 if entries else 0

    return "".join(f"{hash_slot(slots[slot]):04x}" for slot in range(sketch.slots))


def compute_similarities(spark, text, other_texts, sketch):
    base_fp, *other_fps = sketch.fingerprints(pa.array([text, *other_texts]))
    pairs_df = local_frame(
        spark,
        "place int, one string, other string",
        [(n, base_fp, fp) for n, fp in enumerate(other_fps)],
    )
    return [
        value
        for _, value in collect_sorted(
            pairs_df, "place", fingerprint_similarity("one", "other")
        )
    ]


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(), OrderMinHash(kmer_length=1, selected=3, slots=7)]
)
def test_fingerprints_match_reference_regardless_of_adjacent_rows(spark, sketch):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "a",
        "ab" * 400,
        generate_text(1, 300),
        generate_text(2, 300, "dd"),
        generate_text(1, 300),
        None,
    ]
    docs = with_conflicting_columns(documents(spark, *texts), "fingerprint").coalesce(1)
    actual = collect_sorted(add_fingerprints(docs, sketch), "doc_id", "fingerprint")
    assert actual == [
        (doc_id, reference_fingerprint(text or "", sketch))
        for doc_id, text in enumerate(texts)
    ]


def test_similarity_decreases_as_longer_suffix_is_replaced(spark):
    text = generate_text(1, 100_000)
    replacement = generate_text(2, 100_000, "bb")
    edited = [
        text[: int(len(text) * ratio)] + replacement[int(len(text) * ratio) : len(text)]
        for ratio in (1, 0.9, 0.5, 0)
    ]
    identical, near_duplicate, half_replaced, unrelated = compute_similarities(
        spark, text, edited, OrderMinHash()
    )
    assert identical == 1 > near_duplicate > 0.5 > half_replaced > 0.03 > unrelated


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    lines = [generate_text(seed, 100) for seed in range(40)]
    text = "\n".join(lines)
    shuffled = "\n".join(random.Random(1).sample(lines, len(lines)))
    unordered, doubled = compute_similarities(
        spark, text, [shuffled, text * 2], OrderMinHash(selected=1, slots=512)
    )
    (ordered,) = compute_similarities(spark, text, [shuffled], OrderMinHash(slots=512))
    assert unordered > 0.9
    assert (ordered, doubled) == (
        pytest.approx(0.5, abs=0.1),
        pytest.approx(0.5, abs=0.1),
    )


def test_empty_text_matches_only_empty_text(spark):
    assert compute_similarities(spark, "", ["", "a"], OrderMinHash()) == [1, 0]
    assert add_fingerprints(documents(spark)).isEmpty()
