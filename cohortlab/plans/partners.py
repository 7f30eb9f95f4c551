"""Load partner agency extracts and evaluate how well their columns predict income."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.linear import Logistic
from cohortlab.operators.relational import union_all
from cohortlab.operators.splits import stratified_split
from cohortlab.operators.target import count_by_class, classed, with_income_label
from cohortlab.operators.training import Learner
from cohortlab.operators.validation import holdout_quality
from cohortlab.runtime.bounded import create_local_dataframe
from cohortlab.runtime.concurrency import map_concurrently
from cohortlab.runtime.workspace import new_scratch_path
from cohortlab.schema import LABEL, WEIGHT, FeatureRoles
from cohortlab.sources import partner_files
from cohortlab.sources.artifacts import write_table, write_tables
from cohortlab.sources.delimited import LINE_ID, REASON, quarantined
from cohortlab.sources.inference import infer_columns


@dataclass(frozen=True)
class PartnerExtracts:
    """The output table for each non-empty layout, and a schema report with one row per layout and column."""

    tables: dict[int, DataFrame]
    columns: DataFrame


def load_extracts(
    lines: DataFrame, layouts: DataFrame, output_dir: str
) -> PartnerExtracts:
    """Infer each layout's schema, then write one ``layout_<id>`` table per layout and a ``quarantine`` table.

    Lines are parsed once into a staging table partitioned by layout, so each output scans only its own partition.
    """
    spark = lines.sparkSession
    known_layouts = partner_files.collect_layouts(layouts)
    parsed = partner_files.with_cleaned_fields(
        partner_files.check(lines, known_layouts)
    )
    with_partition_col = parsed.withColumn(
        "table", F.when(F.isnull(REASON), F.col("layout_id"))
    )
    staged = write_table(
        with_partition_col, new_scratch_path(spark, "extracts"), ["table"]
    )
    partition_col = F.col("table")
    column_names = {layout.layout_id: layout.column_names for layout in known_layouts}
    schemas = infer_columns(staged.filter(partition_col.isNotNull()), column_names)

    typed_tables = {
        f"layout_{layout_id}": partner_files.cast_records(
            staged.filter(partition_col == layout_id), columns
        )
        for layout_id, columns in schemas.items()
    }
    quarantine = quarantined(staged.filter(partition_col.isNull())).select(
        *lines.columns, REASON
    )
    written_tables = write_tables(
        spark, {**typed_tables, "quarantine": quarantine}, output_dir
    )
    report = create_local_dataframe(
        spark,
        [
            (
                layout_id,
                position,
                column.name,
                column.kind,
                column.role,
                column.present,
                column.missing,
            )
            for layout_id, columns in schemas.items()
            for position, column in enumerate(columns, start=1)
        ],
        "layout_id bigint, position int, column_name string, inferred_type string, role string, "
        "present bigint, missing bigint",
    )
    return PartnerExtracts(
        {layout_id: written_tables[f"layout_{layout_id}"] for layout_id in schemas},
        report,
    )


def evaluate_baseline_models(
    spark: SparkSession, tables: dict[int, DataFrame], learner: Learner = Logistic()
) -> DataFrame:
    """Run a holdout evaluation on each table that has both classes, inferring feature roles from its schema."""

    def evaluate_layout(layout_id: int) -> DataFrame | None:
        table = _with_positional_names(tables[layout_id])
        if dict(table.dtypes).get(LABEL) != "string":
            return None
        labeled = classed(with_income_label(table))
        class_counts = count_by_class(labeled)
        if not all(class_counts):
            return None
        roles = FeatureRoles.from_types(table.dtypes, exclude=[LINE_ID])
        metrics = holdout_quality(
            stratified_split(labeled, LINE_ID), LINE_ID, [learner], roles
        )
        return metrics.select(
            F.lit(layout_id).alias("layout_id"),
            F.lit(sum(class_counts)).alias("classed"),
            F.col("n").alias("test_rows"),
            F.col("positives").alias("test_positives"),
            F.lit(WEIGHT in table.columns).alias("weighted"),
            "auc_roc",
        )

    empty_df = create_local_dataframe(
        spark,
        [],
        "layout_id bigint, classed bigint, test_rows bigint, test_positives bigint, weighted boolean, auc_roc double",
    )
    return union_all(
        [
            empty_df,
            *(
                result
                for result in map_concurrently(spark, evaluate_layout, tables)
                if result is not None
            ),
        ]
    )


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename features by position to avoid collisions with the target, split or other internal columns."""
    reserved_columns = (LINE_ID, LABEL, WEIGHT)
    return df.toDF(
        *(
            name if name in reserved_columns else f"feature_{index}"
            for index, name in enumerate(df.columns)
        )
    )
