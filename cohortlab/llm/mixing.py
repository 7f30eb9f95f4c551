"""Weighted source mixing, interleaved so that every contiguous range of the mix has the target proportions.

Each source's documents are shuffled once per pass, and the resulting word stream is split into fixed-size blocks.
The van der Corput sequence, mapped through the sources' cumulative weights, assigns a source to each slot
of the mix, and a source's n-th slot gets its n-th block. A slot's rank within its source has a closed form, so
the schedule needs no sort. Only ids and sizes are shuffled, never texts. The sources table also stays
distributed, so it scales to one source per web host.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import array_literal
from cohortlab.llm.expressions import WORD_PATTERN, count_matches
from cohortlab.llm.joins import (
    broadcast_if_small,
    content_key,
    replicate_rows,
    join_lookup,
    add_copy_index,
    document_join_condition,
    add_offsets_by_hash,
    add_offsets_by_range,
    deduplicate_documents,
)
from cohortlab.llm.tables import checkpoint_to_parquet, select_texts
from cohortlab.runtime.bounded import create_local_dataframe

ROW_KEY = ("doc_id", "content_key", "copy")
# Unlike doubles, decimals add up to the same total in any order.
EXACT_WEIGHT = "decimal(28,18)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence that is cycled
    over the sources in code-point order, nulls last. The word budget is ``share`` times the corpus word count.
    No source is read more than ``max_passes`` times; any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_passes: int = 3
    block_words: int = 2048
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("Give one or more weights, each finite and not negative.")


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. It depends only on the input rows and the config, not on row order or partitioning."""

    sources: DataFrame  # source, source_index, source_size, target, quota (the target rounded to whole words)
    sizes: DataFrame  # doc_id, content_key, copy, source, size
    excerpts: DataFrame  # slot, offset (in the slot), source_index, doc_id, content_key, copy, pass, start, length

    def taken(self) -> DataFrame:
        """Return each document with its source's columns and ``taken``, its sampled word count including repeats."""
        key = F.struct(*ROW_KEY).alias("key")
        totals = self.excerpts.groupBy(key).agg(F.sum("length").alias("taken"))
        documents = _join_sources(self.sizes, self.sources).select("*", key)
        return documents.join(totals, "key", "left").drop("key").fillna({"taken": 0})


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of ``docs`` (doc_id, text, source) in which each source meets its target word count exactly.

    A null source is treated as its own source. Null and blank texts have size zero and are never sampled. Long
    texts span multiple blocks. Duplicate rows are separate documents, distinguished by ``copy``, and ids may be
    null. Empty input produces an empty mix, and other columns are ignored. The number of sources is unlimited.
    """
    key = content_key(F.col("text"), F.col("source")).alias("content_key")
    word_counts = select_texts(docs, "source").select(
        "doc_id",
        key,
        "source",
        count_matches(F.col("text"), WORD_PATTERN).alias("size"),
    )
    sizes = checkpoint_to_parquet(add_copy_index(word_counts), "sizes")
    sources = checkpoint_to_parquet(
        compute_source_targets(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
        ),
        "sources",
    )

    n_blocks = F.expr(
        f"(quota + {config.block_words - 1}) div {config.block_words}"
    ).alias("blocks")
    slots = build_source_schedule(sources.select("source_index", n_blocks))
    excerpts = _split_into_blocks(_join_sources(sizes, sources), config).join(
        slots, ["source_index", "block"]
    )
    return MixPlan(
        sources,
        sizes,
        excerpts.select(
            "slot", "offset", "source_index", *ROW_KEY, "pass", "start", "length"
        ),
    )


def resample(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs``, with all its columns, once for every time it is sampled into the mix.

    Texts are not truncated, so a source can exceed its target by less than one document.
    """
    plan = plan_mix(docs, config)
    sampled_keys = checkpoint_to_parquet(
        plan.excerpts.filter("start = 0").select("doc_id", "content_key"),
        "document-uses",
    )
    unique_docs = deduplicate_documents(
        docs, plan.sizes.filter("copy = 1").select("doc_id", "content_key"), "source"
    )
    return unique_docs.join(
        broadcast_if_small(sampled_keys),
        document_join_condition(unique_docs, sampled_keys, "source"),
    ).select(unique_docs["*"])


def compute_source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add source_index, target and quota to ``source_sizes`` (source, source_size).

    The word budget is allocated by weight. Sources that cannot supply their allocation are capped, and the
    remainder is redistributed until none exceeds its cap (water-filling). Each iteration runs one aggregation,
    and only a few are needed to converge.
    """
    indexed = add_offsets_by_range(
        source_sizes, F.asc_nulls_last("source"), F.lit(1), "source_index"
    )
    weighted = checkpoint_to_parquet(
        _with_weights(indexed, config.weights), "source-weights"
    )
    budget = Fraction(config.share) * (
        weighted.agg(F.sum("source_size")).first()[0] or 0
    )
    cap = config.max_passes * F.col("source_size")
    weight = F.col("weight")

    words_per_weight = Fraction(0)
    while True:
        allocation = float(words_per_weight) * weight
        capped_words, uncapped_weight = weighted.agg(
            F.sum(F.when(cap <= allocation, cap)),
            F.sum(F.when(cap > allocation, weight.cast(EXACT_WEIGHT))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (budget - (capped_words or 0))
                / Fraction(uncapped_weight)
            )
            <= words_per_weight
        ):
            break
        words_per_weight = next_words_per_weight
    targets = weighted.select(
        "source",
        "source_index",
        "source_size",
        F.least(allocation, cap).alias("target"),
    )
    return targets.withColumn("quota", F.rint("target").cast("bigint"))


def build_source_schedule(sources: DataFrame) -> DataFrame:
    """Interleave each source's ``blocks`` evenly over consecutive slots and return (slot, source_index, block).

    The first 2^k van der Corput points contain each multiple of 2^-k exactly once, so a source whose cumulative
    weight interval is n such steps wide gets exactly n slots. Points beyond the last source are skipped.
    Each interval enumerates its own points, and reversing a point's bits gives its index in the sequence.
    """
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    n_bits = total_blocks.bit_length()

    def assign_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, width, step = (
                batch[name].to_numpy() for name in ("low", "blocks", "step")
            )
            sequence_indices = sum(
                (
                    (((low + step) >> bit) & 1) << (n_bits - 1 - bit)
                    for bit in range(n_bits)
                ),
                np.zeros_like(low),
            )
            n_below_start, n_below_end, slots = (
                _count_points_below(sequence_indices, limit, n_bits)
                for limit in (low, low + width, total_blocks)
            )
            yield pa.record_batch(
                {
                    "slot": slots,
                    "source_index": batch["source_index"],
                    "block": n_below_end - n_below_start,
                }
            )

    intervals = add_offsets_by_range(
        sources, F.col("source_index"), F.col("blocks"), "low"
    )
    return replicate_rows(intervals, "blocks", "step").mapInArrow(
        assign_slots, "slot bigint, source_index bigint, block bigint"
    )


def _count_points_below(
    sequence_indices: np.ndarray, limit: np.ndarray, n_bits: int
) -> np.ndarray:
    """Count the van der Corput points below ``limit`` that precede each sequence index.

    Each set bit of an index corresponds to an evenly spaced grid of points.
    """
    count = np.zeros_like(sequence_indices)
    origin = np.zeros_like(sequence_indices)
    for bit in reversed(range(n_bits)):
        is_set = (sequence_indices >> bit) & 1
        spacing = 1 << (n_bits - bit)
        count += is_set * ((limit - origin + spacing - 1) // spacing)
        origin += is_set * (spacing // 2)
    return count


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Add ``weight``, scaled losslessly by a power of two so that the largest weight is in [0.5, 1)."""
    raw_weights = list(weights.values() if isinstance(weights, Mapping) else weights)
    _, exponent = math.frexp(max(raw_weights))
    scaled_weights = [math.ldexp(weight, -exponent) for weight in raw_weights]
    if not isinstance(weights, Mapping):
        weight_index = (F.col("source_index") % len(scaled_weights)).cast("int")
        return sources.withColumn(
            "weight", array_literal(scaled_weights, "double")[weight_index]
        )
    weight_lookup = create_local_dataframe(
        sources.sparkSession,
        zip(weights, scaled_weights, strict=True),
        "named string, weight double",
    )
    return (
        sources.join(weight_lookup, F.col("source").eqNullSafe(F.col("named")), "left")
        .drop("named")
        .fillna({"weight": 0.0})
    )


def _join_sources(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Join ``sources`` on a hash of the source name, salting hot keys if the table is too large to broadcast."""
    join_key = F.xxhash64("source").alias("source_key")
    documents = sizes.select("*", join_key, F.xxhash64(*ROW_KEY).alias("row_key"))
    lookup = sources.select("*", join_key).withColumnRenamed("source", "own")
    joined = join_lookup(documents, lookup, "source_key", "row_key")
    return joined.filter(F.col("source").eqNullSafe(F.col("own"))).drop(
        "source_key", "row_key", "own"
    )


def _split_into_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Concatenate each source's shuffled passes up to its quota and split the documents at block boundaries."""
    n_passes = F.expr("(quota + source_size - 1) div source_size")
    passes = documents.filter("size > 0 and quota > 0").withColumn(
        "pass", F.explode(F.sequence(F.lit(0), n_passes - 1))
    )
    with_sort_key = passes.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "pass", *ROW_KEY)
    )
    with_offsets = add_offsets_by_hash(
        with_sort_key, ["source_index", "pass"], ["draw", *ROW_KEY], "size"
    )

    doc_start = F.col("pass") * F.col("source_size") + F.col("offset")
    doc_spans = with_offsets.withColumns(
        {"begin": doc_start, "end": F.least(doc_start + F.col("size"), "quota")}
    ).filter("begin < end")
    block_size = config.block_words
    blocks = doc_spans.withColumn(
        "block",
        F.explode(
            F.expr(f"sequence(`begin` div {block_size}, (`end` - 1) div {block_size})")
        ),
    )
    block_start = F.col("block") * block_size
    excerpt_start = F.greatest("begin", block_start)
    excerpt_end = F.least("end", block_start + block_size)
    return blocks.withColumns(
        {
            "offset": excerpt_start - block_start,
            "start": excerpt_start - F.col("begin"),
            "length": excerpt_end - excerpt_start,
        }
    )
