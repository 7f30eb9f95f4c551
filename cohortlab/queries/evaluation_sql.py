"""Independent DuckDB reference SQL for the exact queries in ``evaluation``."""

from __future__ import annotations

from cohortlab.queries.shared_sql import (
    ACCURACY_AND_F1,
    CONFUSION_COUNTS,
    LABELED_SCORES,
)


def _model_metrics_sql(group_by: str) -> str:
    """Build the per-group metrics query. AUC uses the rank sum of the positives, with average ranks for ties."""
    return f"""
    SELECT {group_by}, n, positives, {ACCURACY_AND_F1},
           (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0) AS auc_roc
    FROM (
        SELECT {group_by}, count(*) AS n, sum(actual)::BIGINT AS positives, sum(actual * place) AS rank_sum,
               {CONFUSION_COUNTS}
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                      + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS place
            FROM {LABELED_SCORES})
        GROUP BY ALL)
    """


_THRESHOLDS = f"""
steps AS (
    SELECT model_name, score AS threshold, sum(actual) AS tp_step, sum(1 - actual) AS fp_step
    FROM {LABELED_SCORES} GROUP BY ALL),
points AS (
    SELECT *, (sum(tp_step) OVER down)::BIGINT AS tp, (sum(fp_step) OVER down)::BIGINT AS fp,
           nullif(sum(tp_step) OVER model, 0) AS positives, nullif(sum(fp_step) OVER model, 0) AS negatives,
           row_number() OVER down = 1 AS is_highest,
           coalesce(lead(tp_step) OVER down = tp_step AND lead(fp_step) OVER down = fp_step, false) AS is_midway
    FROM steps WINDOW model AS (PARTITION BY model_name), down AS (model ORDER BY threshold DESC))
"""

MODEL_COMPARISON = f"""
SELECT *, auc_roc IS NOT NULL AND row_number() OVER (ORDER BY auc_roc DESC NULLS LAST, model_name) = 1 AS is_best
FROM ({_model_metrics_sql("model_name")})
"""

MODEL_METRICS_BY_DISTRICT = (
    f"{_model_metrics_sql('model_name, district_id')} WHERE district_id IS NOT NULL"
)

CONFUSION_MATRIX = f"""
SELECT model_name, unnest([1, 0, 1, 0]) AS actual, unnest([1, 1, 0, 0]) AS predicted, unnest([tp, fp, fn, tn]) AS n
FROM (SELECT model_name, {CONFUSION_COUNTS} FROM {LABELED_SCORES} GROUP BY ALL)
"""

CLASSIFICATION_REPORT = f"""
WITH cells AS (SELECT model_name, {CONFUSION_COUNTS} FROM {LABELED_SCORES} GROUP BY ALL),
classes AS (
    SELECT model_name, entry, coalesce(hits / nullif(guesses, 0), 0) AS precision,
           coalesce(hits / nullif(support, 0), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1, support, accuracy
    FROM (
        SELECT model_name, unnest(['0', '1']) AS entry, unnest([tn, tp]) AS hits, unnest([tn + fn, tp + fp]) AS guesses,
               unnest([tn + fp, tp + fn]) AS support, (tp + tn) / (tp + fp + fn + tn) AS accuracy
        FROM cells))
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
"""

ROC_CURVE = f"""
WITH {_THRESHOLDS}
SELECT model_name, fp, tp, threshold, fp / negatives AS fpr, tp / positives AS tpr
FROM points WHERE is_highest OR NOT is_midway
UNION ALL SELECT model_name, 0, 0, NULL, 0 / negatives, 0 / positives FROM points WHERE is_highest
"""

PRECISION_RECALL_CURVE = f"""
WITH {_THRESHOLDS}
SELECT model_name, tp + fp AS flagged, threshold, tp, tp / (tp + fp) AS precision, tp / positives AS recall FROM points
UNION ALL SELECT model_name, 0, NULL, 0, 1, 0 FROM points WHERE is_highest
"""
