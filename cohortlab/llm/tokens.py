"""Tokenize texts and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cohortlab.llm.arrays import (
    SLICE_BYTES,
    Words,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    owners,
    ranges,
    rebatch_by_bytes,
)
from cohortlab.llm.tables import select_texts

TEXT_BYTES_PER_CALL = 256 << 10
TEXTS_PER_CALL = 64
WORDS_PER_LINE = 64
MAX_REMEMBERED_WORDS = 500_000
PIECE_COLUMNS = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    eos_id: int,
    words_stand_alone: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and return (doc_id, piece, start, length, ids_crc32, ids).

    Only documents longer than ``max_tokens`` are split, into full pieces plus a remainder. ``ids_crc32`` is the
    checksum of the ids as little-endian 32-bit integers. Null or empty text yields only ``eos_id``.
    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the driver and broadcast to the executors. Duplicate
    rows and rows with a null id are each tokenized. Empty input produces empty output; other columns are ignored.

    Set ``words_stand_alone`` if the tokenizer drops whitespace and encodes each word independently of other words
    and of trailing punctuation. Each distinct word is then encoded once and cached, which produces the same ids
    several times faster.
    """
    # Workers reuse broadcast values across tasks, so the encoder and its word cache persist too.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(
            batches, "text", SLICE_BYTES if words_stand_alone else TEXT_BYTES_PER_CALL
        ):
            if "encoder" not in worker_state.value:
                worker_state.value["encoder"] = Encoder(
                    worker_state.value["definition"]
                )
            encoder = worker_state.value["encoder"]
            ids, counts = (encoder.by_word if words_stand_alone else encoder.by_text)(
                batch["text"]
            )
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, np.cumsum(counts), eos_id),
                counts + 1,
                max_tokens,
            )
            # The word cache is reallocated as it grows with each batch; Arrow would otherwise retain the old buffers.
            pa.default_memory_pool().release_unused()

    return select_texts(docs).mapInArrow(tokenize_batches, PIECE_COLUMNS)


class Encoder:
    """Encodes batches of texts into a flat array of token ids and a token count per text."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ends_word = _get_word_end_flags(self.tokenizer)
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.list_(pa.int32()))

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            encoding.ids
            for batch in batched(texts.to_pylist(), TEXTS_PER_CALL)
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), np.int32), np.fromiter(
            map(len, ids_per_text), np.int64
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        parts = Words.of(_detach_punctuation(words.spellings))
        encoded = _gather_ids_per_text(
            words, _gather_ids_per_text(parts, self._encode_spellings(parts.spellings))
        )
        return encoded.flatten().to_numpy(), np.diff(encoded.offsets.to_numpy())

    def _encode_spellings(self, distinct_words: pa.Array) -> pa.Array:
        """Encode distinct words using the cache, which keeps the first words seen as they tend to be common."""
        match_indices = pc.index_in(self.words, distinct_words)
        is_hit = match_indices.is_valid()
        hit_indices = match_indices.filter(is_hit).to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = self._encode_new(new_words)
        encoded = _interleave(
            hit_indices, self.word_ids.filter(is_hit), miss_indices, new_ids
        )
        if free_slots := MAX_REMEMBERED_WORDS - len(self.words):
            self.words = pa.concat_arrays([self.words, new_words[:free_slots]])
            self.word_ids = pa.concat_arrays([self.word_ids, new_ids[:free_slots]])
        return encoded

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode uncached words, joining alphabetic ones into lines to halve the cost.

        Each line's ids are split at end-of-word tokens. Non-alphabetic words are encoded individually, as are the
        words of any line whose end-of-word token count does not match its word count.
        """
        joined_indices = np.flatnonzero(
            np.asarray(pc.utf8_is_alpha(words)) & self.ends_word.any()
        )
        line_sizes = np.bincount(np.arange(len(joined_indices)) // WORDS_PER_LINE)
        ids, counts = self.by_text(
            pc.binary_join(to_list_array(words.take(joined_indices), line_sizes), " ")
        )
        is_aligned = (
            np.bincount(owners(counts)[self.ends_word[ids]], minlength=len(line_sizes))
            == line_sizes
        )
        joined_indices = joined_indices[np.repeat(is_aligned, line_sizes)]
        ids = ids[np.repeat(is_aligned, counts)]
        lengths = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        fallback_indices = np.delete(np.arange(len(words)), joined_indices)
        return _interleave(
            joined_indices,
            to_list_array(ids, lengths),
            fallback_indices,
            to_list_array(*self.by_text(words.take(fallback_indices))),
        )


def _get_word_end_flags(tokenizer: Tokenizer) -> np.ndarray:
    """Return a boolean mask of end-of-word tokens, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    flags = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        flags[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return flags


def _detach_punctuation(words: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following period or comma, so ``end.`` reuses the ids of ``end``."""
    data, offsets = flatten_bytes(words)
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_lower = data[positions - 1] | 0x20
    positions = positions[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]
    return to_binary_array(
        np.insert(data, positions, ord(" ")),
        np.diff(offsets + np.searchsorted(positions, offsets)),
    )


def _gather_ids_per_text(words: Words, ids_per_distinct_word: pa.Array) -> pa.Array:
    ids_per_word = ids_per_distinct_word.take(words.codes)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(lengths_to_offsets(words.per_text)),
        ids_per_word.values,
    )


def _interleave(
    indices: np.ndarray,
    values: pa.Array,
    other_indices: np.ndarray,
    other_values: pa.Array,
) -> pa.Array:
    return pa.concat_arrays([values, other_values]).take(
        np.argsort(np.concatenate([indices, other_indices]))
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // max_tokens)
    rows = owners(n_pieces)
    piece_indices = ranges(0, n_pieces)
    lengths = np.minimum(counts[rows] - piece_indices * max_tokens, max_tokens)
    checksums = [
        zlib.crc32(piece)
        for piece in np.split(ids.astype("<u4"), np.cumsum(lengths)[:-1])
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids_crc32": np.array(checksums, np.int64),
            "ids": to_list_array(ids, lengths),
        }
    )
