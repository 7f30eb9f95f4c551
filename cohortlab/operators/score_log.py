"""Join logged scores from external models to ground-truth labels, and rank persons by score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.metrics import SCORE
from cohortlab.operators.relational import (
    find_hot_keys,
    salted_join,
    latest_per_key,
    hint_sort_merge_join,
    deduplicate_messages,
)
from cohortlab.operators.target import classed
from cohortlab.schema import TARGET

MODEL = "model_name"


def filter_valid_scores(log_df: DataFrame) -> DataFrame:
    """Keep rows with a ``person_id`` and a score in [0, 1]. NaN is excluded because Spark orders it above 1."""
    return log_df.filter(F.isnotnull("person_id") & F.col(SCORE).between(0, 1))


def join_ground_truth(
    scores_df: DataFrame,
    persons_df: DataFrame,
    hot_keys: Mapping[int, int],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Inner join scores to labeled persons, adding the label and the person's ``carry`` columns."""
    labels_df = classed(persons_df).select("person_id", TARGET, *carry)
    return salted_join(
        scores_df, labels_df, "person_id", hot_keys, spread_by="score_id"
    )


def get_labeled_scores(
    log_df: DataFrame, persons_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return valid, deduplicated scores with their labels, salting the join for frequently scored persons."""
    valid_df = filter_valid_scores(log_df)
    deduplicated_df = deduplicate_messages(
        valid_df, "score_id", ["person_id", MODEL, SCORE]
    )
    return join_ground_truth(
        deduplicated_df, persons_df, find_hot_keys(valid_df, "person_id"), carry
    )


def top_prospects(
    log_df: DataFrame, members_df: DataFrame, group_col: str, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` members by latest score per model and ``group_col``, breaking ties by ``person_id``.

    Scores are reduced to one per person and model before the join, and each task keeps only its local
    ``top_n`` rows before the ranking shuffle.
    """
    valid_df = filter_valid_scores(log_df).select(
        MODEL, "person_id", SCORE, "scored_at", "score_id"
    )
    latest_df = latest_per_key(
        valid_df, [MODEL, "person_id"], ["scored_at", "score_id"]
    )
    rank_window = Window.partitionBy(MODEL, group_col).orderBy(
        F.desc(SCORE), "person_id"
    )
    return (
        latest_df.join(
            hint_sort_merge_join(members_df.select("person_id", group_col)), "person_id"
        )
        .select(
            MODEL,
            group_col,
            F.row_number().over(rank_window).alias("rank"),
            "person_id",
            SCORE,
        )
        .filter(F.col("rank") <= top_n)
    )
