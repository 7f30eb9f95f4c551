"""NumPy and Arrow utilities for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# 2^64 divided by the golden ratio: an odd multiplier that mixes each bit into all higher bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, returning uint64 values."""
    mixed = values.view(np.uint64) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets in a flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent index of each element after flattening items of the given lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows with equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` present in ``sorted_values``, using binary search."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, returning (rows, starts, ends) in sorted order."""
    row_prefix = rows.astype(np.int64) << 32
    packed_starts = np.sort(row_prefix + starts)
    packed_ends = np.sort(row_prefix + ends)
    is_boundary = np.ones(len(packed_starts) + 1, bool)
    is_boundary[1:-1] = packed_starts[1:] > packed_ends[:-1]
    packed_starts = packed_starts[is_boundary[:-1]]
    packed_ends = packed_ends[is_boundary[1:]]
    return packed_starts >> 32, packed_starts & 0xFFFFFFFF, packed_ends & 0xFFFFFFFF


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from consecutive slices of ``data``, with ``lengths`` measured in elements."""
    offsets = (lengths_to_offsets(lengths) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from consecutive slices of ``values`` with the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``size`` bytes of ``column``, which bounds memory usage per task."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, length in zip(*find_runs(byte_offsets // size), strict=True):
            yield batch.slice(start, length)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``size`` rows without splitting a key across batches. Input must be sorted by ``key``."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        starts, _ = find_runs(buffer[key].to_numpy())
        offset = 0
        for boundary in starts[find_runs(starts // size)[0]][1:]:
            yield buffer.slice(offset, boundary - offset)
            offset = boundary
        buffer = buffer.slice(offset)
    if buffer is not None and len(buffer):
        yield buffer


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, tokenized on ASCII whitespace."""

    spellings: pa.Array
    codes: np.ndarray  # each word's index into the ``spellings`` dictionary
    starts: np.ndarray  # each word's byte offset in the concatenated texts
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = flatten_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = in_word[boundaries[:-1]]
        starts = boundaries[:-1][is_word]
        encoded = (
            to_binary_array(data[in_word], np.diff(boundaries)[is_word])
            .view(pa.string())
            .dictionary_encode()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            np.diff(np.searchsorted(starts, offsets)),
        )
