"""Tests for sequence packing: every token must appear exactly once in the output."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blotter.llm import tokens
from blotter.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    first_fit_decreasing,
    pack_pieces,
)
from blotter.llm.queries import TOKENIZER_FILE
from blotter.llm.tokens import TextEncoder, tokenizer_path
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

END = 1


def reference_token_ids(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_first_fit_decreasing_matches_linear_scan():
    sizes = random.Random(1).choices(range(1, 101), k=500)
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        first_fit = next(
            bin_index
            for bin_index, load in enumerate(bin_loads)
            if load + sizes[item] <= 100
        )
        expected[item] = [first_fit, bin_loads[first_fit]]
        bin_loads[first_fit] += sizes[item]
    assert dict(enumerate(first_fit_decreasing(sizes, 100).tolist())) == expected
    with pytest.raises(ValueError, match="no bin"):
        first_fit_decreasing([101], 100)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_when_cache_overflows(monkeypatch, file):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    rng = random.Random(2)
    encoder = TextEncoder(tokenizer_path(file))
    fragments = [
        "It",
        "'s",
        "ΟΔΟΣ",
        "J̌",
        "́",
        "12",
        "?!",
        "<|endoftext|>",
        "語",
        " ",
        "\x85",
        " ",
        " ",
        "\n",
    ]
    for _ in range(8):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            *("".join(rng.choices(fragments, k=30)) for _ in range(30)),
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == reference_token_ids(file, texts)


def test_documents_round_trip_through_packed_sequences(spark, as_if_large):
    exact_fit_text = " ".join(["a"] * 127)
    texts = [
        *EDGE_CASE_TEXTS,
        exact_fit_text,
        f"{exact_fit_text} a",
        generate_text(0, 30_000),
        *(generate_text(n, n % 90) for n in range(600)),
    ]
    docs = with_conflicting_columns(
        documents(spark, *texts), "ids", "group", "length", "draw"
    )
    pieces_df = tokenize_into_pieces(
        docs.repartition(3),
        tokenizer_path(TOKENIZER_FILE),
        END,
        128,
        docs_per_group=200,
    )
    packed_df = pack_pieces(pieces_df, 128)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }

    restored = defaultdict(list)
    expected = [[*ids, END] for ids in reference_token_ids(TOKENIZER_FILE, texts)]
    for piece in packed_df.orderBy("doc_id", "start").collect():
        assert (piece.start, piece.doc_tokens) == (
            len(restored[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        restored[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert list(restored.values()) == expected

    lengths = [len(ids) for ids in sequences.values()]
    assert max(lengths) == 128
    assert sum(lengths) == sum(map(len, expected)) > 0.97 * 128 * len(lengths)


def test_packs_all_duplicate_rows_without_group_skew(spark):
    docs = documents(spark, *[{"doc_id": None, "text": "same"}] * 400).coalesce(1)
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path(TOKENIZER_FILE), END, docs_per_group=50
    )
    assert max(values(pieces_df.groupBy("group").count(), "count")) < 100
    assert (
        pack_pieces(pieces_df).select("sequence_id", "offset").distinct().count() == 400
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(
        tokenize_into_pieces(documents(spark), tokenizer_path(TOKENIZER_FILE), END)
    ).isEmpty()
