"""Minimizer-based text segmentation, in which identical byte windows always get the same anchor.

A window's anchor is its minimizer: the smallest hash among its substrings of about half the window size.
Adjacent windows usually share an anchor, and a segment is a run of such windows. The anchor depends only on the
window's bytes, so it can be used as a partition key for suffixes, and a window with a unique anchor is not a duplicate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    isin_sorted,
    merge_spans,
    owners,
    ranges,
    find_runs,
    mix_hash64,
    rebatch_by_bytes,
)
from cohortlab.llm.tables import checkpoint_to_parquet
from cohortlab.operators.relational import get_shuffle_partitions

MIN_WINDOW = 16
TEXT_BYTES_PER_BUCKET = 16 << 20
# Hash the text in chunks that fit in the CPU cache.
HASH_STEP = 1 << 15
# A packet is one shuffle row holding these arrays, as raw bytes, for all segments of one text batch and bucket.
# 32-bit anchors are enough within a bucket, since a hash collision only adds a few false-positive candidate bytes.
ANCHOR_RECORD_DTYPES = {
    "anchor": np.int32,
    "doc_id": np.int64,
    "start": np.int32,
    "length": np.int32,
    "repeated": np.bool_,
}


@dataclass(frozen=True)
class Segments:
    """Segments of a text batch, as parallel arrays of row index, byte offset within the text, length and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, window_size: int) -> Segments:
        """Segment the texts so that each window is in exactly one segment of at most twice the window size."""
        anchors = _compute_window_anchors(data, window_size)
        has_window = np.diff(offsets) >= window_size
        is_boundary = np.zeros(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[offsets[:-1][has_window]] = is_boundary[
            offsets[1:][has_window] - window_size + 1
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        n_windows = np.where(
            boundaries[:-1] + window_size <= offsets[rows + 1], np.diff(boundaries), 0
        )

        # Periodic text keeps the same anchor throughout, so split long runs into normal-sized segments.
        max_windows = window_size - _get_anchor_length(window_size) + 1
        segments_per_run = -(-n_windows // max_windows)
        run_ids = owners(segments_per_run)
        run_offsets = ranges(0, segments_per_run) * max_windows
        starts = boundaries[run_ids] + run_offsets
        rows = rows[run_ids]
        lengths = (
            np.minimum(n_windows[run_ids] - run_offsets, max_windows) + window_size - 1
        )
        return cls(
            rows, starts - offsets[rows], lengths, anchors[starts].view(np.int64)
        )


def _get_anchor_length(window_size: int) -> int:
    return window_size // 16 * 8


def _compute_window_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    anchor_length = _get_anchor_length(window_size)
    anchors = np.empty(max(len(data) - window_size + 1, 0), np.uint64)
    for chunk_start in range(0, len(anchors), HASH_STEP):
        chunk = data[chunk_start : chunk_start + HASH_STEP + window_size - 1]
        uint64_words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=(1,)).copy()
        hashes = np.ones(len(chunk) - anchor_length + 1, np.uint64)
        for shift in range(0, anchor_length, 8):
            hashes = mix_hash64(hashes + uint64_words[shift : shift + len(hashes)])
        covered_bytes = anchor_length
        while covered_bytes < window_size:
            step = min(covered_bytes - anchor_length + 1, window_size - covered_bytes)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered_bytes += step
        anchors[chunk_start : chunk_start + len(hashes)] = hashes
    return anchors


def collect_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    """Collect each key's distinct (``start``, ``end``) pairs into a packed ``spans`` array for ``merge_collected_spans``."""
    packed = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("end")
    return spans_df.groupBy(*keys).agg(F.collect_set(packed).alias("spans"))


def merge_collected_spans(
    column: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack collected spans and merge overlapping or adjacent ones, returning row indices, starts and ends."""
    packed = pc.list_flatten(column).to_numpy()
    return merge_spans(
        pc.list_parent_indices(column).to_numpy(), packed >> 32, packed & 0xFFFFFFFF
    )


def suspect_regions(texts_df: DataFrame, window_size: int) -> DataFrame:
    """Return candidate duplicate regions (doc_id, content_key, start, content), whose anchors occur more than once.

    Every duplicated window falls within a candidate region. Only anchors and positions are shuffled to find
    the regions, so unique text is filtered out before the suffix sort.
    """
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(total_bytes / TEXT_BYTES_PER_BUCKET),
        4 * get_shuffle_partitions(texts_df),
    )
    schema = "bucket bigint, " + ", ".join(
        f"{name} binary" for name in ANCHOR_RECORD_DTYPES
    )
    packets = texts_df.mapInArrow(
        lambda batches: _bucket_anchors(batches, window_size, n_buckets), schema
    )
    shared_df = packets.groupBy("bucket").applyInArrow(
        _find_shared_segments, "doc_id bigint, start int, end int"
    )
    candidates_df = texts_df.join(
        checkpoint_to_parquet(collect_spans(shared_df, "doc_id"), "shared-anchors"),
        "doc_id",
    )
    keyed_df = candidates_df.withColumn("content_key", F.xxhash64("text"))
    return keyed_df.mapInArrow(
        _extract_regions,
        "doc_id bigint, content_key bigint, start bigint, content binary",
    )


def _bucket_anchors(
    batches: Iterable[pa.RecordBatch], window_size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition anchors into buckets, emitting those the task already knows are duplicated only once.

    The remaining segments for such an anchor need no lookup. They are merged into spans and distributed across
    all buckets, which avoids skew even when a third of the corpus shares the same passage.
    """
    known_duplicates = np.empty(0, np.int64)
    for batch in rebatch_by_bytes(batches, "text"):
        segments = Segments.of(*flatten_bytes(batch["text"]), window_size)
        doc_ids = batch["doc_id"].to_numpy()
        order = np.argsort(segments.anchors)
        run_starts, counts = find_runs(segments.anchors[order])
        should_emit = ~isin_sorted(
            segments.anchors[order[run_starts]], known_duplicates
        )
        emitted = order[run_starts[should_emit]]
        is_duplicate = counts[should_emit] > 1
        known_duplicates = np.sort(
            np.concatenate([known_duplicates, segments.anchors[emitted[is_duplicate]]])
        )

        rest = np.delete(np.arange(len(order)), emitted)
        rows, starts, ends = merge_spans(
            segments.rows[rest],
            segments.starts[rest],
            (segments.starts + segments.lengths)[rest],
        )
        fields = {
            "anchor": (segments.anchors[emitted], np.zeros_like(rows)),
            "doc_id": (doc_ids[segments.rows[emitted]], doc_ids[rows]),
            "start": (segments.starts[emitted], starts),
            "length": (segments.lengths[emitted], ends - starts),
            "repeated": (is_duplicate, np.ones(len(rows), bool)),
        }
        bucket_hashes = mix_hash64(
            np.concatenate([segments.anchors[emitted], doc_ids[rows] + starts])
        )
        buckets = (bucket_hashes >> np.uint64(16)).view(np.int64) % n_buckets
        order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
        run_starts, bucket_sizes = find_runs(buckets[order])
        arrays = {
            name: np.concatenate(fields[name]).astype(dtype)[order]
            for name, dtype in ANCHOR_RECORD_DTYPES.items()
        }
        packed = {
            name: to_binary_array(values, bucket_sizes)
            for name, values in arrays.items()
        }
        yield pa.record_batch({"bucket": buckets[order[run_starts]], **packed})


def _find_shared_segments(packets: pa.Table) -> pa.Table:
    fields = {
        name: flatten_bytes(packets[name].combine_chunks())[0].view(dtype)
        for name, dtype in ANCHOR_RECORD_DTYPES.items()
    }
    anchors = np.sort(fields["anchor"])
    is_shared = fields["repeated"] | isin_sorted(
        fields["anchor"], anchors[1:][anchors[1:] == anchors[:-1]]
    )
    starts = fields["start"][is_shared]
    return pa.table(
        {
            "doc_id": fields["doc_id"][is_shared],
            "start": starts,
            "end": starts + fields["length"][is_shared],
        }
    )


def _extract_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        data, offsets = flatten_bytes(batch["text"])
        rows, starts, ends = merge_collected_spans(batch["spans"])
        # Different texts with the same doc_id also receive each other's spans, so clip spans to the text length.
        lengths = np.maximum(np.minimum(ends, np.diff(offsets)[rows]) - starts, 0)
        content = to_binary_array(
            data[ranges(offsets[rows] + starts, lengths)], lengths
        )
        keys = {name: batch[name].take(rows) for name in ("doc_id", "content_key")}
        yield pa.record_batch({**keys, "start": starts, "content": content})
