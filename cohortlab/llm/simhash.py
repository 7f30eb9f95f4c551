"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within a given distance only if their Hamming balls of half that radius share a variant. Each
distinct fingerprint therefore emits its whole ball, and fingerprints that share a variant are verified in one task.

Variants are partitioned by their low bits, called the *cell*. All variants of one fingerprint in one cell are
shuffled as a single row and expanded afterwards: 56 rows instead of 2,081 for a distance of four. A cell with too
many variants, because the corpus is large or has many near-duplicates, is split on additional bits.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import array_literal
from cohortlab.llm.arrays import (
    GOLDEN_RATIO_64,
    owners,
    ranges,
    find_runs,
    rebatch_by_bytes,
)
from cohortlab.llm.components import connected_components, find_component_roots
from cohortlab.llm.joins import (
    broadcast_if_small,
    content_key,
    join_lookup,
    document_join_condition,
    deduplicate_documents,
)
from cohortlab.llm.tables import checkpoint_to_parquet, select_texts
from cohortlab.operators.relational import union_all

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BITS_PER_SPLIT = 10
MAX_VARIANTS_PER_CELL = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, content_key, fingerprint and component_id for each row of ``docs`` (doc_id, text).

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest id in the connected component. Null, empty and blank texts have fingerprint zero and are clustered
    normally. Duplicate rows are preserved. Rows with a null id are also clustered; a group containing only such
    rows has a null ``component_id``. Empty input produces empty output.
    Texts are never truncated; other columns are ignored.
    """
    return _cluster_fingerprints(docs, shingle_words, max_distance).select(
        "doc_id", "content_key", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id and preserving all columns."""
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")) & (
        F.col("content_key") == F.col("first_key")
    )
    grouped = _cluster_fingerprints(docs, shingle_words, max_distance).groupBy(
        "doc_id", "content_key", is_canonical.alias("is_first")
    )
    duplicates = checkpoint_to_parquet(
        grouped.count().filter("not is_first or count > 1"), "near-duplicates"
    )
    dropped = checkpoint_to_parquet(
        duplicates.filter("not is_first"), "dropped-documents"
    )
    canonical_docs = docs.join(
        broadcast_if_small(dropped), document_join_condition(docs, dropped), "left_anti"
    )
    return deduplicate_documents(canonical_docs, duplicates.filter("is_first"))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute the SimHash of each document and return (doc_id, content_key, fingerprint).

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, repeated shingles count each time, and a text with fewer than ``shingle_words`` words is one shingle.
    """

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            simhashes = _compute_fingerprints(
                batch["text"].cast(pa.binary()).to_pylist(), shingle_words
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(simhashes)
            )

    keyed_docs = select_texts(docs).withColumn(
        "content_key", content_key(F.col("text"))
    )
    return keyed_docs.mapInArrow(
        fingerprint_batches, "doc_id bigint, content_key bigint, fingerprint bigint"
    )


def find_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_variants: int = MAX_VARIANTS_PER_CELL,
) -> DataFrame:
    """Return edges (a, b) that yield the same connected components as all pairs within ``max_distance``.

    Expects a materialized DataFrame of distinct ``fingerprint`` values.
    """
    radius = math.ceil(max_distance / 2)
    balls = distinct_fingerprints.select(
        "fingerprint", F.lit(0).cast("bigint").alias("cell")
    )
    n_fixed_bits = 0
    unskewed_dfs = []
    while n_fixed_bits < BITS:
        bits = range(n_fixed_bits, min(n_fixed_bits + BITS_PER_SPLIT, BITS))
        balls = _split_cells(balls, bits, radius)
        n_fixed_bits = bits.stop
        cell_sizes = balls.groupBy("cell").agg(
            F.sum(_hamming_ball_size(BITS - n_fixed_bits, n_fixed_bits, radius)).alias(
                "variants"
            )
        )
        skewed_cells = checkpoint_to_parquet(
            cell_sizes.filter(
                (F.col("variants") > max_variants) & (n_fixed_bits < BITS)
            ).select("cell"),
            "heavy-cells",
        )
        if skewed_cells.isEmpty():
            break
        skewed_cells = broadcast_if_small(skewed_cells)
        unskewed_dfs.append(
            balls.join(skewed_cells, "cell", "left_anti").withColumn(
                "fixed", F.lit(n_fixed_bits)
            )
        )
        balls = balls.join(skewed_cells, "cell", "left_semi")
    return _find_edges_by_cell(
        union_all([*unskewed_dfs, balls.withColumn("fixed", F.lit(n_fixed_bits))]),
        max_distance,
    ).distinct()


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each document's fingerprint with the id and content key of its group's canonical row.

    Fingerprints are deduplicated before the search.
    """
    doc_fingerprints = checkpoint_to_parquet(
        fingerprints(docs, shingle_words), "fingerprints"
    )
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "content_key")
    ).alias("first")
    distinct_fingerprints = checkpoint_to_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(first_doc), "distinct-fingerprints"
    )
    labels = connected_components(
        find_fingerprint_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    canonical_docs = (
        labels.join(distinct_fingerprints, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    canonical_lookup = join_lookup(
        labels,
        checkpoint_to_parquet(canonical_docs, "group-leaders"),
        "component",
        "fingerprint",
    )
    canonical = F.coalesce("leader", "first")
    groups = distinct_fingerprints.join(canonical_lookup, "fingerprint", "left").select(
        "fingerprint",
        canonical.doc_id.alias("component_id"),
        canonical.content_key.alias("first_key"),
    )
    return join_lookup(
        doc_fingerprints,
        checkpoint_to_parquet(groups, "groups"),
        "fingerprint",
        "doc_id",
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    hashes, ends = array("Q"), []
    for text in texts:
        words = text.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words)))),
            strict=False,
        )
        hashes.extend(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
        )
        ends.append(len(hashes))

    # Deriving bit counts from per-text byte histograms takes 8 passes instead of 64.
    counts = np.diff(ends, prepend=0)
    bin_offsets = owners(counts) * 256
    bits_of_byte = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + column, minlength=256 * len(texts)).reshape(-1, 256)
        @ bits_of_byte
        for column in np.asarray(hashes, "<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > counts[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _build_bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def _enumerate_flip_masks(bits: range, max_flips: int) -> list[int]:
    """Return all masks that flip at most ``max_flips`` of ``bits``, ordered by number of flips."""
    return [
        _build_bitmask(flipped_bits)
        for count in range(max_flips + 1)
        for flipped_bits in combinations(bits, count)
    ]


def _hamming_ball_size(n_bits: int, n_fixed_bits: int, radius: int) -> Column:
    """Count a row's variants over ``n_bits`` more bits, after deducting its cell's bit flips from ``radius``."""
    cell_distance = F.bit_count(
        F.col("fingerprint")
        .bitwiseXOR(F.col("cell"))
        .bitwiseAND(_build_bitmask(range(n_fixed_bits)))
    )
    sizes = [
        sum(math.comb(n_bits, count) for count in range(radius - n_flipped + 1))
        for n_flipped in range(radius + 1)
    ]
    return array_literal(sizes, "int")[cell_distance]


def _split_cells(balls: DataFrame, bits: range, radius: int) -> DataFrame:
    flip_masks = F.slice(
        array_literal(_enumerate_flip_masks(bits, radius), "bigint"),
        1,
        _hamming_ball_size(len(bits), bits.start, radius),
    )
    fingerprint_bits = F.col("fingerprint").bitwiseAND(_build_bitmask(bits))
    cell = (
        F.col("cell")
        .bitwiseOR(fingerprint_bits.bitwiseXOR(F.col("flip")))
        .alias("cell")
    )
    return balls.withColumn("flip", F.explode(flip_masks)).select("fingerprint", cell)


def _find_edges_by_cell(balls: DataFrame, max_distance: int) -> DataFrame:
    """Enumerate the variants in each ``cell`` of ``fixed`` bits and reduce the verified pairs to a spanning forest."""
    radius = math.ceil(max_distance / 2)
    remaining_masks = {
        n_fixed_bits: [
            np.array(
                _enumerate_flip_masks(range(n_fixed_bits, BITS), radius - n_flipped),
                np.int64,
            )
            for n_flipped in range(radius + 1)
        ]
        for n_fixed_bits in (*range(BITS_PER_SPLIT, BITS, BITS_PER_SPLIT), BITS)
    }

    def find_cell_edges(table: pa.Table) -> pa.Table:
        simhashes = np.sort(table["fingerprint"].to_numpy())
        n_fixed_bits = table["fixed"][0].as_py()
        centres = (simhashes & ~_build_bitmask(range(n_fixed_bits))) | table["cell"][
            0
        ].as_py()
        cell_distances = _hamming_distance(simhashes, centres)
        variants, source_indices = [], []
        for n_flipped, flip_masks in enumerate(remaining_masks[n_fixed_bits]):
            indices = np.flatnonzero(cell_distances == n_flipped).astype(np.int32)
            variants.append((centres[indices, None] ^ flip_masks).ravel())
            source_indices.append(np.repeat(indices, len(flip_masks)))
        a, b = _find_verified_pairs(
            simhashes,
            np.concatenate(variants),
            np.concatenate(source_indices),
            max_distance,
        )
        roots = simhashes[find_component_roots(a, b, len(simhashes))]
        return pa.table(
            {"a": roots[roots != simhashes], "b": simhashes[roots != simhashes]}
        )

    return balls.groupBy("cell", "fixed").applyInArrow(
        find_cell_edges, "a bigint, b bigint"
    )


def _find_verified_pairs(
    simhashes: np.ndarray,
    variants: np.ndarray,
    source_indices: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each variant's source fingerprints with the one nearest the variant, avoiding an all-pairs comparison.

    Any pair within ``max_distance`` has a midpoint variant, whose nearest source is within that distance of both.
    """
    collisions = _find_candidate_duplicates(variants)
    variants = variants[collisions]
    source_indices = source_indices[collisions]
    order = np.lexsort(
        (_hamming_distance(variants, simhashes[source_indices]), variants)
    )
    variants = variants[order]
    source_indices = source_indices[order]
    run_starts, sizes = find_runs(variants)
    # If all sources flipped the same bit, they also collide on the variant without that flip, so skip this one.
    is_needed = (
        np.bitwise_and.reduceat(variants ^ simhashes[source_indices], run_starts) == 0
    )
    run_starts = run_starts[is_needed]
    sizes = sizes[is_needed]
    pairs = (
        np.repeat(source_indices[run_starts].astype(np.int64), sizes - 1)
        * len(simhashes)
        + source_indices[ranges(run_starts + 1, sizes - 1)]
    )
    a, b = np.divmod(np.unique(pairs), len(simhashes))
    is_close = _hamming_distance(simhashes[a], simhashes[b]) <= max_distance
    return a[is_close], b[is_close]


def _find_candidate_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate values, possibly with a few false positives.

    Sorting hashes with the index packed into their low bits is faster than an argsort.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = (values.view(np.uint64) * GOLDEN_RATIO_64 & ~index_mask) | np.arange(
        len(values), dtype=np.uint64
    )
    packed.sort()
    collisions = np.flatnonzero((packed[1:] ^ packed[:-1]) <= index_mask)
    return (packed[np.union1d(collisions, collisions + 1)] & index_mask).astype(
        np.int64
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
