"""Tests for ingesting survey files and partner extracts. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import gzip

import pytest
from cohortlab.plans.partners import evaluate_baseline_models
from cohortlab.queries import profiling
from cohortlab.schema import TARGET
from tests.support import collect_sorted_rows

VALID_LINES = {
    "41, Clerk, 2.5, 50000+.": (41, "Clerk", 2.5, "50000+", 1),
    '+7,  "Own firm, ""big""", 1e2, - 50000.\r': (
        7,
        'Own firm, "big"',
        100.0,
        "- 50000",
        0,
    ),
    '"12", "\tNA\xa0", .5, refused': (12, None, 0.5, "refused", None),
    "12k, na, Infinity, ...": (None, "na", None, None, None),
    "2147483648, ?, 1e999, 50000+ .": (None, None, None, "50000+", 1),
    "3.0, Cut off": (None, "Cut off", None, None, None),
    ",,,": (None, None, None, None, None),
}
QUARANTINED_LINES = {
    '1, "Open, 2, 50000+.': "open_quote",
    "1, a, 2, 50000+., extra": "too_many_fields",
}
BLANK = ["", " \t\u2003\r"]


def make_lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def test_rejected_labels_are_written_unmodified(spark, awkward_dir, tmp_path):
    encoded_df = profiling.encode_income_label(spark, awkward_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected_df.count() == encoded_df.filter("rejected").count()
    assert {row.label for row in rejected_df.collect()} == {
        "-50000.",
        "?.",
        ".",
        "?",
        None,
    }


def test_partner_feature_names_do_not_collide_with_internal_columns(spark):
    feature_exprs = [
        "id % 7",
        "string(id % 3)",
        "id % 5",
        "id % 11",
        "string(id % 2)",
        "id % 13",
    ]
    label_expr = f"if({' + '.join(f'int({expr})' for expr in feature_exprs)} + id % 17 > 27, '50000+.', '- 50000.')"
    df = spark.range(600).selectExpr("id", *feature_exprs, label_expr)
    columns_by_layout = {
        1: ["side", "fold", "codes", "point", "segment", TARGET],
        2: list("abcdef"),
    }
    result_df = evaluate_baseline_models(
        spark,
        {
            layout: df.toDF("line_id", *columns, "label")
            for layout, columns in columns_by_layout.items()
        },
    )
    colliding_row, control_row = collect_sorted_rows(result_df.drop("layout_id"))
    assert colliding_row == control_row and 0.75 < control_row[-1] < 1
