"""Independent DuckDB reference SQL for the queries in ``sampling`` whose results do not depend on randomness."""

from cohortlab.queries.shared_sql import LABELED_PERSONS

SPLIT_SUMMARY = f"""
WITH sizes AS (SELECT count(*) AS n, count(*) FILTER (income_label = 1) AS high, (n + 4) // 5 AS tested FROM {LABELED_PERSONS}),
quotas AS (SELECT *, (2 * tested * high + n) // (2 * n) AS tested_high FROM sizes),
sides AS (
    SELECT 'test' AS side, tested AS records, tested_high AS positives FROM quotas
    UNION ALL SELECT 'train', n - tested, high - tested_high FROM quotas)
SELECT side, records, records - positives AS negatives, positives FROM sides WHERE records > 0
"""

TRAINING_WEIGHTS = f"""
SELECT person_id, income_label, CASE WHEN isfinite(weight) AND weight >= 0 THEN weight ELSE 1 END AS row_weight,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY income_label)) AS class_weight,
       row_weight * class_weight AS training_weight
FROM {LABELED_PERSONS}
"""
