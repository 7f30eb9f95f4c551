from __future__ import annotations

import numpy as np
import pytest

from cohortlab.cli import main
from tests import brute_force
from tests.support import read_rows, collect_sorted_rows

SMALL_ENSEMBLE_ARGS = [
    "--forest-trees",
    "4",
    "--forest-depth",
    "4",
    "--boosting-trees",
    "2",
    "--boosting-depth",
    "2",
]


@pytest.fixture(scope="module")
def results(spark, small_dir, tmp_path_factory):
    """Run the full pipeline on one text file and return the output directory."""
    work_dir = tmp_path_factory.mktemp("pipeline")
    (work_dir / "input.data").write_bytes(
        "\n".join(row["line"] for row in read_rows(small_dir, "survey_lines")).encode()
    )
    main(
        [
            "analyze",
            str(work_dir / "input.data"),
            str(work_dir / "output"),
            "--folds",
            "2",
            "--segments",
            "3",
            *SMALL_ENSEMBLE_ARGS,
        ]
    )
    return work_dir / "output"


@pytest.fixture
def table(spark, results):
    return lambda name: spark.read.parquet(str(results / name)).toPandas()


def test_model_comparison_matches_written_scores(table):
    comparison = table("classification/comparison")
    scores = table("classification/test_scores")
    folds = table("classification/cross_validation")
    assert len(comparison) == 3 and comparison.index[comparison.is_best].tolist() == [
        comparison.auc_roc.idxmax()
    ]
    for row in comparison.itertuples():
        model_scores = scores[scores.model == row.model]
        assert (row.test_rows, row.tp) == (
            len(model_scores),
            ((model_scores.score > 0.5) & (model_scores.income_label == 1)).sum(),
        )
        assert row.auc_roc == pytest.approx(
            brute_force.auc(model_scores.income_label, model_scores.score)
        )
        assert row.cv_auc_mean == pytest.approx(
            folds[folds.model == row.model].auc.mean()
        )
    assert (
        folds.fold_rows.sum() / 3 + len(scores) / 3
        == table("ingest/lines").income_label.count()
    )
    for name in (
        "class_reports",
        "roc_curves",
        "precision_recall_curves",
        "chart_curves",
    ):
        assert set(table(f"classification/{name}").model) == set(comparison.model)


def test_listed_query_runs_by_name(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "table_shape: The persons table at a glance" in capsys.readouterr().out
    main(["query", "table_shape", small_dir, str(tmp_path)])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")).select("records", "fields")
    ) == [(1200, 42)]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["watch", str(tmp_path / "absent"), str(tmp_path / "output")])
    assert (
        exc_info.value.code == 1 and "There is no input at" in capsys.readouterr().err
    )
