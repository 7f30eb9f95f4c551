"""Skew-resistant joins and cumulative sums for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import map_literal
from cohortlab.llm.tables import checkpoint_to_parquet
from cohortlab.operators.relational import (
    find_hot_keys,
    salted_join,
    get_shuffle_partitions,
)

MAX_BROADCAST_ROWS = 200_000
COPIES_PER_LOT = 10_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Larger tables fall back to a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join ``lookup``, using a broadcast join if it is small and a salted join otherwise.

    ``lookup`` must be a narrow, materialised table with one row per bigint ``key``.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return facts.join(F.broadcast(lookup), key, "left")
    return salted_join(facts, lookup, key, find_hot_keys(facts, key), spread_by, "left")


def content_key(text: Column, *extra_cols: Column) -> Column:
    """Return a content hash that distinguishes rows with the same ``doc_id``. Null text is treated as empty."""
    hash_inputs = [
        part
        for column in extra_cols
        for part in (column.isNull(), column.cast("string"))
    ]
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")), *hash_inputs)


def document_join_condition(
    docs: DataFrame, metadata: DataFrame, *extra_cols: str
) -> Column:
    """Build the condition that joins documents to materialised metadata on ``doc_id`` and ``content_key``."""
    key = content_key(docs["text"], *(docs[name] for name in extra_cols))
    return docs["doc_id"].cast("bigint").eqNullSafe(metadata["doc_id"]) & (
        key == metadata["content_key"]
    )


def deduplicate_documents(
    docs: DataFrame, repeated: DataFrame, *extra_cols: str
) -> DataFrame:
    """Keep one row of ``docs`` for each (doc_id, content_key) in the materialised table ``repeated``.

    All other rows bypass the deduplication shuffle.
    """
    if repeated.isEmpty():
        return docs
    duplicate_keys = broadcast_if_small(repeated)
    join_condition = document_join_condition(docs, repeated, *extra_cols)
    key = F.struct("doc_id", content_key(F.col("text"), *map(F.col, extra_cols))).alias(
        "key"
    )
    duplicates = docs.join(duplicate_keys, join_condition, "left_semi").select(
        key, F.struct("*").alias("row")
    )
    deduplicated = (
        duplicates.groupBy("key").agg(F.first("row").alias("row")).select("row.*")
    )
    return docs.join(duplicate_keys, join_condition, "left_anti").union(deduplicated)


def add_copy_index(df: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index within each group of identical rows.

    Duplicates are shuffled as counts and then expanded in chunks of bounded size.
    """
    return replicate_rows(
        df.groupBy(*df.columns).agg(F.count("*").alias("_n")), "_n", "copy"
    ).drop("_n")


def replicate_rows(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Repeat each row ``count_col`` times, with a zero-based index in column ``name``.

    Large counts are split into chunks and distributed across tasks.
    """
    last_index = F.col(count_col) - 1
    chunks = df.filter(last_index >= 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_LOT)))
    )
    copy_indices = F.sequence(
        "_first", F.least(last_index, F.col("_first") + COPIES_PER_LOT - 1)
    )
    # Chunks are tiny until exploded, so AQE would otherwise coalesce them into a single partition.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df), *df.columns, "_first"
    )
    return repartitioned.select(*df.columns, F.explode(copy_indices).alias(name))


def add_offsets_by_hash(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], size: str
) -> DataFrame:
    """Add ``offset``, the cumulative ``size`` of the preceding rows in each group.

    The first column of ``order`` must be a 64-bit hash. Its leading bits split each group into more buckets than
    there are tasks. Each bucket is summed separately and offset by the totals of the preceding buckets, so no
    task processes a whole group.
    """
    bucket_bits = (4 * get_shuffle_partitions(df)).bit_length()
    bucketed = df.withColumn("_band", F.shiftright(order[0], 64 - bucket_bits))
    bucket_cols = [*group_cols, "_band"]
    totals = bucketed.groupBy(*bucket_cols).agg(F.sum(size).alias(size))
    base_offsets = totals.select(
        *bucket_cols,
        _sum_preceding_rows(F.col(size), group_cols, ["_band"]).alias("_base"),
    )
    offset = F.col("_base") + _sum_preceding_rows(F.col(size), bucket_cols, order)
    return (
        bucketed.join(base_offsets, bucket_cols)
        .withColumn("offset", offset)
        .drop("_band", "_base")
    )


def add_offsets_by_range(
    df: DataFrame, order: Column, size: Column, name: str
) -> DataFrame:
    """Add column ``name``, the cumulative ``size`` of all preceding rows when sorted by the unique key ``order``.

    Rows are range-partitioned by the key and checkpointed. Only the partition totals are collected to the driver.
    """
    partitioned = checkpoint_to_parquet(
        df.repartitionByRange(order).withColumn("_band", F.spark_partition_id()),
        "ranges",
    )
    totals = dict(sorted(partitioned.groupBy("_band").agg(F.sum(size)).collect()))
    base_offsets = map_literal(
        dict(zip(totals, accumulate(totals.values(), initial=0), strict=False)),
        "int",
        "bigint",
    )
    return partitioned.withColumn(
        name,
        base_offsets[F.col("_band")] + _sum_preceding_rows(size, ["_band"], [order]),
    ).drop("_band")


def _sum_preceding_rows(
    size: Column, group_cols: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(size).over(window) - size
