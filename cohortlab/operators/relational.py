"""General-purpose DataFrame operations that are robust to key skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import map_literal
from cohortlab.runtime.workspace import materialize

MAX_HOT_KEY_SHARE = 0.01
# The minimum support that Spark's frequent-items sketch accepts.
MIN_SKETCH_SUPPORT = 1e-4
SALTS_PER_TASK = 4


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint that the next join on ``df`` should be a sort-merge join, so that neither side is broadcast.

    Spark estimates scan size from the compressed file size and the fraction of columns read. Two columns of a wide
    table can therefore be estimated at a few megabytes, yet take over a gigabyte when collected for a broadcast.
    """
    return df.hint("merge")


def deduplicate_messages(
    messages_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row of ``key`` and ``columns`` per message, assuming rows with the same key are exact duplicates.

    Duplicates match in every column, so a hash aggregation can drop them before the shuffle.
    """
    return messages_df.select(key, *columns).distinct()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls first), with ``aggregates`` over all of the key's rows.

    Uses an aggregation rather than a window, so each task shuffles one candidate per key, even for hot keys.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("winner")
    aggregated_df = df.groupBy(*keys).agg(
        latest_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated_df.select(*keys, "winner.*", *aggregates)


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add ``aggregates`` over all of ``df`` to every row, without moving the rows to a single partition."""
    materialized_df = materialize(df)
    scalar_subquery = materialized_df.agg(
        F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    ).scalar()
    return (
        materialized_df.withColumn("_totals", scalar_subquery)
        .select("*", "_totals.*")
        .drop("_totals")
    )


def mark_best(
    df: DataFrame, metric_col: str, tie_breakers: Sequence[Column | str]
) -> DataFrame:
    """Add ``is_best`` to flag the highest non-null ``metric_col``, breaking ties by the lowest ``tie_breakers``."""
    sort_key = F.struct(F.negative(metric_col).alias("order"), *tie_breakers)
    ranked_df = with_global_aggregates(
        df.withColumn("_standing", F.when(F.isnotnull(metric_col), sort_key)),
        _best=F.min("_standing"),
    )
    is_best = F.coalesce(F.col("_standing") == F.col("_best"), F.lit(False))
    return ranked_df.withColumn("is_best", is_best).drop("_standing", "_best")


def find_hot_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Return the salt count for each key with more rows than an average shuffle partition, or over 1% of all rows.

    A bounded-size frequent-items sketch finds the candidates, and a single aggregation counts them.
    """
    num_partitions = get_shuffle_partitions(df)
    threshold = min(MAX_HOT_KEY_SHARE, 1 / num_partitions)
    keys_df = df.select(key).dropna()
    candidates = keys_df.freqItems([key], max(threshold, MIN_SKETCH_SUPPORT)).first()[0]
    counts = dict(
        keys_df.groupBy(F.when(F.col(key).isin(candidates), F.col(key)))
        .count()
        .collect()
    )
    total = sum(counts.values())
    counts.pop(None, None)
    return {
        value: math.ceil(SALTS_PER_TASK * num_partitions * n / total)
        for value, n in counts.items()
        if n > threshold * total
    }


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Mapping[int, int],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on the ID column ``key``, salting ``hot_keys`` to spread their rows across tasks.

    A hot key's fact rows are salted by a hash of ``spread_by`` and its lookup row is replicated once per salt.
    All other keys have one salt, so the lookup side grows by a few rows per task. Both sides may be of any size.
    """
    num_salts = F.when(
        F.col(key).isin(list(hot_keys)),
        map_literal(hot_keys, "bigint", "int")[F.col(key)],
    ).otherwise(1)
    salted_df = facts_df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(
        hint_sort_merge_join(replicated_df), [key, "_salt"], how
    ).drop("_salt")
