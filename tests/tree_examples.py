"""Synthetic weighted records with a learnable signal for testing tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from cohortlab.schema import TARGET, FeatureRoles

MIXED_ROLES = FeatureRoles(numeric=("x", "y"), categorical=("kind", "place"))


def make_mixed_type_df(spark: SparkSession, num_rows: int) -> DataFrame:
    return spark.range(num_rows).selectExpr(
        "id",
        "pmod(hash(id, 1), 40) as x",
        "pmod(hash(id, 2), 9) as y",
        "string(pmod(hash(id, 3), 7)) as kind",
        "string(pmod(hash(id, 4), 11)) as place",
        "double(1 + pmod(hash(id, 5), 1000) / 7) as weight",
        f"int(x + 4 * y + if(kind = '2', 25, 0) - if(place = '5', 30, 0) + pmod(hash(id, 6), 200) > 150) as {TARGET}",
    )
