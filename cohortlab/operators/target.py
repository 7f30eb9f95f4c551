"""Label encoding, class balance checks and training weights for the binary income target."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.labels import (
    INCOME_CLASSES,
    parse_income_label,
    sanitize_weight,
    remove_dots,
)
from cohortlab.functions.numbers import ratio
from cohortlab.functions.text import null_if_in
from cohortlab.operators.relational import with_global_aggregates
from cohortlab.schema import LABEL, TARGET, WEIGHT


def encode_labels(
    records: DataFrame, label: str = LABEL, classes: Mapping[str, int] = INCOME_CLASSES
) -> DataFrame:
    """Add ``label_clean``, ``income_label`` and a ``rejected`` flag for labels that match neither class."""
    return records.withColumns(
        {
            "label_clean": null_if_in(remove_dots(label)),
            TARGET: parse_income_label(label, classes),
        }
    ).withColumn("rejected", F.isnull(TARGET))


def with_income_label(records: DataFrame) -> DataFrame:
    """Add ``income_label``, which is null if the raw label is missing or unrecognized."""
    return records.withColumn(TARGET, parse_income_label(LABEL))


def classed(records: DataFrame) -> DataFrame:
    """Return records with a non-null ``income_label``, deriving the column if it is absent."""
    return (
        records if TARGET in records.columns else with_income_label(records)
    ).filter(F.isnotnull(TARGET))


def label_balance(records: DataFrame) -> DataFrame:
    """Return each cleaned label's class, count, share of all records and share of labeled records."""
    raw_counts = encode_labels(records.groupBy(LABEL).count())
    clean_counts = raw_counts.groupBy(
        F.ifnull("label_clean", F.lit("")).alias("label_clean"), TARGET
    ).agg(F.sum("count").alias("persons"))
    labeled_count = F.when(F.isnotnull(TARGET), F.col("persons"))
    return with_global_aggregates(
        clean_counts, everyone=F.sum("persons"), classed=F.sum(labeled_count)
    ).select(
        *clean_counts.columns,
        ratio("persons", "everyone").alias("share_of_all"),
        ratio(labeled_count, "classed").alias("class_share"),
    )


def count_by_class(records: DataFrame) -> list[int]:
    """Return the record counts for class 0 and class 1."""
    return list(
        records.agg(
            *(F.count_if(F.col(TARGET) == label) for label in (0, 1))
        ).collect()[0]
    )


def row_weight(records: DataFrame) -> Column:
    """Return the sanitized survey weight, or 1 if there is no weight column."""
    return (
        sanitize_weight(F.col(WEIGHT).try_cast("double"))
        if WEIGHT in records.columns
        else F.lit(1.0)
    )


def balanced_class_weight(class_counts: Sequence[int]) -> Column:
    """Return ``n / (2 * class count)`` for each record, so both classes have the same total weight."""
    return F.get(
        F.lit(
            [
                sum(class_counts) / (2 * count) if count else 0.0
                for count in class_counts
            ]
        ),
        TARGET,
    )


def with_training_weights(records: DataFrame) -> DataFrame:
    """Add ``row_weight``, ``class_weight`` and their product to labeled records, and drop the raw label and weight.

    Apart from the IDs, the target and these three weights, all remaining columns are features.
    """
    weights = {
        "row_weight": row_weight(records),
        "class_weight": balanced_class_weight(count_by_class(records)),
    }
    return (
        records.withColumns(weights)
        .withColumn("training_weight", F.col("row_weight") * F.col("class_weight"))
        .drop(LABEL, WEIGHT)
    )
