"""Find and remove exact duplicate passages across documents using a partitioned suffix array.

1. ``anchors`` filters out text that cannot repeat and splits the rest into segments. Suffixes that share their
   first ``min_bytes`` bytes have the same anchor, so the suffix array splits into independent partitions.
2. Identical segments are aggregated before the shuffle and sorted once. An anchor that still has too many distinct
   segments is split into individual windows, each partitioned by its own hash, which bounds the partition size.
3. Each task builds the enhanced suffix array for its partitions and scans the interval tree for maximal repeats.
4. The repeats are joined back to every occurrence of their segments.

Suffixes are truncated at the segment boundary, which keeps the work linear even for a large cluster of
near-duplicates. The scan therefore yields a long passage as a chain of overlapping repeats (links) that cover it
exactly, and ``maximal_repeats`` merges the links that have the same occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.anchors import (
    MIN_WINDOW,
    Segments,
    collect_spans,
    merge_collected_spans,
    suspect_regions,
)
from cohortlab.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    merge_spans,
    owners,
    ranges,
    rebatch_by_bytes,
    rebatch_by_key,
)
from cohortlab.llm.joins import broadcast_if_small, document_join_condition
from cohortlab.llm.suffix_array import Repeats, SuffixArray
from cohortlab.llm.tables import checkpoint_to_parquet, select_texts

MIN_BYTES = 50
MAX_WINDOW = 256
MAX_SEGMENTS_PER_ANCHOR = 4096
SEGMENTS_PER_SORT = 1024
REGION_SLICE_BYTES = 256 << 10

ReportFn = Callable[[pa.RecordBatch, Repeats], pa.RecordBatch]


def maximal_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_segments: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Find all occurrences of repeat groups of at least ``min_bytes`` UTF-8 bytes, within or across documents.

    Returns (group_id, length, n_occurrences, doc_id, start). A group extends as long as its set of occurrences is
    unchanged, so any part of a passage that also occurs elsewhere forms a separate group.
    Rows with a null id or text are ignored, and duplicate rows produce duplicate occurrences.
    """
    matches = _report_segment_occurrences(
        docs,
        min_bytes,
        max_segments,
        _report_occurrences,
        "offset bigint, content binary",
    )
    location = F.struct(
        "doc_id", "content_key", (F.col("start") + F.col("offset")).alias("start")
    )
    occurrences = checkpoint_to_parquet(
        matches.select("content", location.alias("place")), "occurrences"
    )
    origins = occurrences.groupBy("content").agg(
        F.min("place").alias("origin"), F.count("*").alias("n_occurrences")
    )

    # Links in the same chain occur in the same documents, at the same offsets from their first occurrence.
    relative_hash = F.xxhash64(
        "place.doc_id",
        "place.content_key",
        F.col("place.start") - F.col("origin.start"),
    )
    links = occurrences.join(
        checkpoint_to_parquet(origins, "origins"), "content"
    ).groupBy(*origins.columns)
    chains = _merge_overlapping_links(
        links.agg(F.sum(relative_hash.cast("decimal(20,0)")).alias("pattern"))
    )
    grouped = occurrences.join(chains, "content")
    return grouped.select(
        "group_id", "length", "n_occurrences", "place.doc_id", "place.start"
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_segments: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_bytes, spans (start and end byte offsets of the
    maximal removed ranges), kept (the remaining bytes) and text (``kept`` decoded, with U+FFFD for split characters).
    Matches are evaluated against the original input. Null text is treated as empty. Repeats within a document or
    between rows with the same id are retained. Rows with a null id are excluded from matching. Empty input
    produces empty output. Texts are never truncated; other columns are ignored.
    """
    matches = _report_segment_occurrences(
        docs,
        min_bytes,
        max_segments,
        _report_removal_spans,
        "offset bigint, until bigint, after bigint",
    )
    removals = matches.filter(F.col("doc_id") > F.col("after")).select(
        "doc_id",
        "content_key",
        (F.col("start") + F.col("offset")).alias("start"),
        (F.col("start") + F.col("until")).alias("end"),
    )
    spans = checkpoint_to_parquet(
        collect_spans(removals, "doc_id", "content_key"), "repeat-spans"
    )
    texts = select_texts(docs)
    with_spans = texts.join(
        spans, document_join_condition(texts, spans), "left"
    ).select(texts["doc_id"], "text", "spans")
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    return with_spans.mapInArrow(_remove_spans, schema).withColumn(
        "text", F.make_valid_utf8(F.expr("string(kept)"))
    )


def _report_segment_occurrences(
    docs: DataFrame,
    window: int,
    max_segments: int,
    report_fn: ReportFn,
    report_schema: str,
) -> DataFrame:
    """Apply ``report_fn`` to distinct segments and join the results to each occurrence (doc_id, content_key, start)."""
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(
            f"The shortest repeat must have {MIN_WINDOW} to {MAX_WINDOW} bytes."
        )
    regions = checkpoint_to_parquet(
        suspect_regions(select_texts(docs).dropna(subset="doc_id"), window),
        "suspect-regions",
    )
    segment_schema = (
        "anchor bigint, content binary, doc_id bigint, content_key bigint, start bigint"
    )
    occurrences = regions.mapInArrow(
        lambda batches: _extract_segments(batches, window), segment_schema
    )
    segments = checkpoint_to_parquet(
        _count_copies(occurrences.withColumn("copies", F.lit(1))), "segments"
    )

    over_limit = (
        segments.groupBy("anchor")
        .agg((F.count("*") > max_segments).alias("crowded"))
        .filter("crowded")
    )
    skewed_anchors = broadcast_if_small(
        checkpoint_to_parquet(over_limit, "crowded-anchors")
    )
    windows = _count_copies(
        _split_skewed_segments(segments.join(skewed_anchors, "anchor"), window)
    )
    segments = segments.join(skewed_anchors, "anchor", "left_anti").unionByName(windows)
    occurrences = _split_skewed_segments(
        occurrences.join(skewed_anchors, "anchor", "left"), window
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor", SEGMENTS_PER_SORT):
            suffixes = SuffixArray.of(*flatten_bytes(batch["content"]), window)
            yield report_fn(batch, suffixes.maximal_repeats(batch["copies"].to_numpy()))

    digest = F.xxhash64("content").alias("digest")
    partitioned = (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .select("*", digest)
    )
    reported = checkpoint_to_parquet(
        partitioned.mapInArrow(
            scan_partition, f"anchor bigint, digest bigint, {report_schema}"
        ),
        "repeats",
    )
    start = (F.col("start") + F.col("shift")).alias("start")
    # Segments of very common passages skew this join; adaptive query execution splits the skewed partitions.
    return occurrences.select("anchor", digest, "doc_id", "content_key", start).join(
        reported, ["anchor", "digest"]
    )


def _merge_overlapping_links(links: DataFrame) -> DataFrame:
    """Merge overlapping links with the same pattern into chains, each keyed by its first link's ``content``."""
    start = F.col("origin.start")
    end = start + F.length("content")
    window_spec = Window.partitionBy("pattern").orderBy(start, "content")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = links.withColumn("opens", F.coalesce(start > prev_max_end, F.lit(True)))
    chains = flagged.withColumn("chain", F.count_if("opens").over(window_spec)).groupBy(
        "pattern", "chain", "n_occurrences"
    )
    return chains.agg(
        F.xxhash64("pattern", "chain").alias("group_id"),
        F.min(F.struct(start, "content")).content.alias("content"),
        (F.max(end) - F.min(start)).alias("length"),
    )


def _count_copies(segments: DataFrame) -> DataFrame:
    return segments.groupBy("anchor", "content").agg(
        F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies")
    )


def _split_skewed_segments(segments: DataFrame, window: int) -> DataFrame:
    """Explode the segments of skewed anchors into sliding windows, each with a new anchor and byte offset ``shift``."""
    is_skewed = F.col("crowded")
    max_shift = F.when(is_skewed, F.length("content") - window).otherwise(0)
    content = F.when(
        is_skewed, F.substring("content", F.col("shift") + 1, window)
    ).otherwise(F.col("content"))
    anchor = F.when(is_skewed, F.xxhash64("anchor", content)).otherwise(F.col("anchor"))
    shifted = segments.withColumn("shift", F.explode(F.sequence(F.lit(0), max_shift)))
    return shifted.withColumns({"content": content, "anchor": anchor})


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "content", REGION_SLICE_BYTES):
        data, offsets = flatten_bytes(batch["content"])
        segments = Segments.of(data, offsets, window)
        content = to_binary_array(
            data[ranges(offsets[segments.rows] + segments.starts, segments.lengths)],
            segments.lengths,
        )
        keys = {
            name: batch[name].take(segments.rows) for name in ("doc_id", "content_key")
        }
        starts = batch["start"].to_numpy()[segments.rows] + segments.starts
        yield pa.record_batch(
            {"anchor": segments.anchors, "content": content, **keys, "start": starts}
        )


def _build_report_batch(
    segments: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: segments[name].take(rows) for name in ("anchor", "digest")} | columns
    )


def _report_occurrences(segments: pa.RecordBatch, repeats: Repeats) -> pa.RecordBatch:
    data, bounds = flatten_bytes(segments["content"])
    group_starts = np.cumsum(repeats.sizes) - repeats.sizes
    positions = bounds[repeats.strings[group_starts]] + repeats.offsets[group_starts]
    contents = to_binary_array(
        data[ranges(positions, repeats.lengths)], repeats.lengths
    )
    return _build_report_batch(
        segments,
        repeats.strings,
        offset=repeats.offsets,
        content=contents.take(owners(repeats.sizes)),
    )


def _report_removal_spans(segments: pa.RecordBatch, repeats: Repeats) -> pa.RecordBatch:
    """Reduce repeat groups to per-segment byte spans [``offset``, ``until``) to remove where doc_id > ``after``.

    In a segment's first document, only groups that occur in an earlier document are removed. In its later
    documents, the group covering the whole segment is removed, which subsumes all smaller groups.
    """
    min_doc_ids = segments["doc_id"].to_numpy()
    segment_lengths = np.diff(flatten_bytes(segments["content"])[1])
    lengths = np.repeat(repeats.lengths, repeats.sizes)
    is_duplicate = (
        repeats.over_group(np.minimum, min_doc_ids) < min_doc_ids[repeats.strings]
    )
    duplicate_offsets = repeats.offsets[is_duplicate]
    rows, starts, ends = merge_spans(
        repeats.strings[is_duplicate],
        duplicate_offsets,
        duplicate_offsets + lengths[is_duplicate],
    )
    full_match_rows = repeats.strings[lengths == segment_lengths[repeats.strings]]
    return _build_report_batch(
        segments,
        np.concatenate([rows, full_match_rows]),
        offset=np.concatenate([starts, np.zeros_like(full_match_rows)]),
        until=np.concatenate([ends, segment_lengths[full_match_rows]]),
        after=np.concatenate([min_doc_ids[rows] - 1, min_doc_ids[full_match_rows]]),
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        data, offsets = flatten_bytes(batch["text"])
        rows, starts, ends = merge_collected_spans(batch["spans"])
        n_bytes = np.diff(offsets)
        n_removed = np.bincount(rows, ends - starts, len(batch)).astype(np.int64)
        remaining = to_binary_array(
            np.delete(data, ranges(offsets[rows] + starts, ends - starts)),
            n_bytes - n_removed,
        )
        spans = to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
            np.bincount(rows, None, len(batch)),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "spans": spans,
                "kept": remaining,
            }
        )
