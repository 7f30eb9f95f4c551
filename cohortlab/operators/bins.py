"""Feature binning for training trees on large tables: a few bytes per record, in blocks that need no conversion."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.codes import CODES_COLUMN, VectorLayout
from cohortlab.functions.vectors import to_matrix
from cohortlab.operators.splits import uniform_hash
from cohortlab.operators.training import KEY, Examples
from cohortlab.schema import DEFAULT_SEED, TARGET, WEIGHT

MAX_BINS = 128

# As in MLlib, candidate thresholds are computed on a sample; the trees are then trained on all records.
THRESHOLD_SAMPLE_SIZE = 50_000

BYTE_VALUES = 256
ROWS_PER_BLOCK = 60_000

# The packed bins of a batch of records, followed by one array per additional column.
Block = tuple[np.ndarray, ...]

# Maps a block to the payload sent through Spark: the block itself, or a handle to it.
BlockTransform = Callable[[Block], tuple]


def sample_for_thresholds(examples: Examples, features: Column) -> np.ndarray:
    """Return one row of sampled values for each element of the array column ``features``."""
    sample_df = examples.frame.filter(
        uniform_hash(KEY, "thresholds", DEFAULT_SEED) * examples.rows
        <= THRESHOLD_SAMPLE_SIZE
    )
    return to_matrix(sample_df.select(features).toArrow()[0]).T


def compute_rank_thresholds(values: np.ndarray) -> list[float]:
    """Return quantile split thresholds, or an empty list if there are at most ``MAX_BINS`` distinct values.

    MLlib would put them all at quantiles of the records. In a monetary column that is nearly always 0 these fall
    just above 0, which hides the large amounts. So half of them are quantiles of the distinct values instead.
    Both sets are rank-based and therefore robust to outliers.
    """
    distinct = np.unique(values)
    probabilities = np.arange(1, MAX_BINS // 2) / (MAX_BINS // 2)
    if len(distinct) <= MAX_BINS:
        return []
    return np.union1d(
        *(
            np.quantile(array, probabilities, method="lower")
            for array in (values, distinct)
        )
    ).tolist()


def _midpoints(values: np.ndarray) -> list[float]:
    distinct = np.unique(values)
    return ((distinct[:-1] + distinct[1:]) / 2).tolist()


class BinLayout:
    """Maps each feature of the vector to its location in a record's packed bytes.

    A numeric or frequency-encoded feature has its own byte, holding the number of its ``cuts`` that the value
    exceeds. Several one-hot features share a byte as bit fields. In both cases a feature's bin is
    ``min(byte & mask ^ match, last)``, so an indicator's bin is 0 if the record has that category and 1 otherwise.
    """

    def __init__(self, layout: VectorLayout, cuts: Sequence[Sequence[float]]):
        self.layout = layout
        self.cuts = [np.array(feature_cuts, float) for feature_cuts in cuts]
        self.fields = []
        ordinals = [
            (byte, BYTE_VALUES - 1, 0, max(len(feature_cuts), 1))
            for byte, feature_cuts in enumerate(cuts)
        ]
        indicators, bits_used = [], [8] * len(cuts)
        for column, num_slots in enumerate(layout.indicators):
            for first_slot in range(0, num_slots, BYTE_VALUES - 1):
                count = min(num_slots - first_slot, BYTE_VALUES - 1)
                bits = count.bit_length()
                if all(used + bits > 8 for used in bits_used):
                    bits_used.append(0)
                byte, shift = next(
                    (byte, used)
                    for byte, used in enumerate(bits_used)
                    if used + bits <= 8
                )
                bits_used[byte] += bits
                self.fields.append((column, first_slot, count, byte, shift))
                indicators += [
                    (byte, (2**bits - 1) << shift, slot_code << shift, 1)
                    for slot_code in range(1, count + 1)
                ]
        features = np.array(
            [*ordinals[: layout.numbers], *indicators, *ordinals[layout.numbers :]]
        ).T
        self.bytes_per_record = len(bits_used)
        self.byte = features[0]
        self.sizes = features[3] + 1
        self.mask, self.match, self.last = features[1:].astype(np.uint8)

    def byte_ranges(self) -> list[int]:
        """Return an exclusive upper bound for the values of each byte in a record."""
        upper_bounds = [len(feature_cuts) + 1 for feature_cuts in self.cuts] + [1] * (
            self.bytes_per_record - len(self.cuts)
        )
        for _, _, count, byte, shift in self.fields:
            upper_bounds[byte] += count << shift
        return upper_bounds

    def pack(self, codes: np.ndarray) -> np.ndarray:
        """Bin and pack a matrix of codes into a byte matrix with one column per record."""
        numerics, slots, frequencies = np.split(
            codes.T, np.cumsum([self.layout.numbers, len(self.layout.indicators)])
        )
        packed = np.zeros((self.bytes_per_record, len(codes)), np.uint8)
        for byte, (values, cuts) in enumerate(
            zip([*numerics, *frequencies], self.cuts, strict=True)
        ):
            packed[byte] = np.searchsorted(cuts, values)
        for column, first_slot, count, byte, shift in self.fields:
            slot_code = slots[column] - first_slot + 1
            packed[byte] |= (
                np.where((slot_code > 0) & (slot_code <= count), slot_code, 0).astype(
                    np.uint8
                )
                << shift
            )
        return packed


def find_split_thresholds(examples: Examples) -> list[list[float]]:
    """Return candidate split thresholds for each numeric feature, then each frequency-encoded feature."""
    numerics, _, frequencies = examples.layout.blocks()
    sample = sample_for_thresholds(examples, F.concat(numerics, frequencies))
    return [compute_rank_thresholds(values) or _midpoints(values) for values in sample]


def partition_into_blocks(
    encoded_df: DataFrame,
    bins: BinLayout,
    columns: Sequence[Column | str],
    num_partitions: int,
    form: BlockTransform = tuple,
) -> RDD[tuple]:
    """Pack the records' bins and numeric ``columns`` into blocks distributed evenly over ``num_partitions``."""
    blocks_df = encoded_df.select(CODES_COLUMN, *columns).mapInArrow(
        partial(_to_blocks, bins, form), "number int, block binary"
    )
    partitioned_df = blocks_df.withColumn(
        "task", F.spark_partition_id() + F.col("number")
    ).repartitionById(num_partitions, "task")
    return partitioned_df.rdd.map(lambda row: pickle.loads(row.block))


def build_example_blocks(
    examples: Examples,
    bins: BinLayout,
    seed: int,
    num_partitions: int,
    form: BlockTransform = tuple,
) -> RDD[tuple]:
    """Build blocks of bins, labels, weights, and the key hashes that ``draw_uniform_from_hashes`` uses for per-tree sampling."""
    columns = [
        F.col(TARGET).cast("tinyint"),
        F.col(WEIGHT).cast("double"),
        F.hash(F.lit(seed), KEY),
    ]
    return partition_into_blocks(examples.frame, bins, columns, num_partitions, form)


def draw_uniform_from_hashes(hashes: np.ndarray, draw_index: int) -> np.ndarray:
    """Return the ``draw_index``-th uniform 32-bit draw for each 32-bit hash, using MurmurHash3's finalizer."""
    state = hashes.view(np.uint32) + np.uint32(draw_index * 0x9E3779B9 % 2**32)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        state ^= state >> shift
        state *= np.uint32(factor)
    return state ^ (state >> 16)


def _to_blocks(
    bins: BinLayout, form: BlockTransform, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_batch(batch: pa.RecordBatch) -> Block:
        codes, *other_columns = batch.columns
        return bins.pack(to_matrix(codes)), *(
            column.to_numpy() for column in other_columns
        )

    for block_index, block in enumerate(
        coalesce_blocks(map(pack_batch, filter(len, batches)), ROWS_PER_BLOCK)
    ):
        yield pa.record_batch(
            {
                "number": pa.array([block_index], pa.int32()),
                "block": [pickle.dumps(form(block))],
            }
        )


def coalesce_blocks(blocks: Iterable[Block], min_rows: int) -> Iterator[Block]:
    """Merge consecutive blocks so that all but the last have at least ``min_rows`` records."""
    buffer, buffered_rows = [], 0
    for block in blocks:
        buffer.append(block)
        buffered_rows += block[0].shape[1]
        if buffered_rows >= min_rows:
            yield concat_blocks(buffer) if len(buffer) > 1 else block
            buffer, buffered_rows = [], 0
    if buffer:
        yield concat_blocks(buffer)


def concat_blocks(blocks: Sequence[Block]) -> Block:
    """Concatenate blocks along the record axis."""
    return tuple(
        np.concatenate(arrays, axis=-1) for arrays in zip(*blocks, strict=True)
    )
