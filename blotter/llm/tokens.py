"""Encode texts as token ids using the `tokenizers` library."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from blotter.llm import ragged
from blotter.llm.texts import TokenizedTexts, chunks

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

# Memory limit per Python worker for the cache of words and their token ids.
CACHE_BYTES = 64 << 20

# The library uses about 100 bytes per token, so limit the amount of text encoded per call.
_ENCODE_BATCH_BYTES = 128 << 10

_PROBE_TEXT = " Two  words,\tor 12\r\nmore\x0bof\x0cthem's \n"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ[TOKENIZER_FOLDER_VARIABLE]) / name)


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    If the tokenizer drops whitespace and never merges across it, each distinct word is encoded once and cached,
    which is several times faster. Otherwise, each text is encoded in full.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_bytes()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._works_by_word:
            ids = self._encode_each(texts)
            return ids.flatten().to_numpy(), pc.list_value_length(
                ids
            ).to_numpy().astype(np.int64)
        words = TokenizedTexts.of(texts)
        ids = self._vocabulary_ids(words.vocabulary)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        starts = offsets[words.codes]
        lengths = np.diff(offsets)[words.codes]
        return ids.values.to_numpy()[
            ragged.concat_ranges(starts, lengths)
        ], ragged.row_sums(lengths, words.counts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """The tokenizer, initialized lazily so that only processes that encode text build it."""
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        full_text_ids, *per_word_ids = self._encode_each(
            pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
        ).to_pylist()
        return full_text_ids == [
            token_id for word_ids in per_word_ids for token_id in word_ids
        ]

    def _vocabulary_ids(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indices = pc.index_in(self._known_words, value_set=vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(vocabulary)), hit_indices, assume_unique=True
        )
        new_words = vocabulary.take(miss_indices)
        new_ids = self._encode_each(new_words)
        all_ids = pa.concat_arrays(
            [self._known_ids.filter(vocab_indices.is_valid()), new_ids]
        )
        self._remember(new_words, new_ids)
        return all_ids.take(
            pc.inverse_permutation(np.concatenate([hit_indices, miss_indices]))
        )

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Cache words and their ids. If the cache is full, evict its newer half, since frequent words appear early."""
        num_retained = len(self._known_words)
        if self._known_words.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            num_retained //= 2
        self._known_words = pa.concat_arrays([self._known_words[:num_retained], words])
        self._known_ids = pa.concat_arrays([self._known_ids[:num_retained], ids])

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        parts = [self._known_ids[:0]]
        for chunk in chunks(texts, _ENCODE_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], self._known_ids.type)
            )
        return pa.concat_arrays(parts)
