"""Independent DuckDB SQL reference queries for the output of the ``streams`` jobs after all input is processed."""

from cohortlab.queries.files_sql import PARSED_LINES
from cohortlab.queries.shared_sql import (
    ACCURACY_AND_F1,
    ARRIVALS,
    CONFUSION_COUNTS,
    LABELED_SCORES,
    clean_string_sql,
    nearest_centers_sql,
    unpivot_numeric_sql,
    scorecard_scores_sql,
    unpivot_categorical_sql,
)

STREAM_INGEST_SURVEY_FILES = f"""
WITH {PARSED_LINES}
SELECT file_name, count(*) AS lines, count(*) FILTER (reason = 'blank') AS blank,
       count(*) FILTER (reason != 'blank') AS quarantined, count(*) FILTER (reason IS NULL) AS loaded,
       count(income_label) FILTER (reason IS NULL) AS classed,
       count(*) FILTER (reason IS NULL AND income_label = 1) AS positives
FROM parsed GROUP BY file_name
"""

STREAM_LATEST_RECORDS = f"""
SELECT person_id, arrival_id, count(*) OVER (PARTITION BY person_id) AS versions, district_id, age,
       weeks_worked_in_year, {clean_string_sql("education")} AS education, income_label
FROM {ARRIVALS} WHERE person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY recorded_at DESC NULLS LAST, arrival_id DESC) = 1
"""

STREAM_SCORE_ARRIVALS = scorecard_scores_sql(
    ARRIVALS, "arrival_id", "arrival_id, person_id"
)

STREAM_DAILY_COLUMN_PROFILE = f"""
WITH received AS (SELECT *, received_at::DATE AS day FROM {ARRIVALS})
SELECT day, column_name, count(*) AS records, count(*) - count(value) AS missing, avg(value) AS mean,
       stddev_pop(value) AS std, NULL::BIGINT AS distinct_values
FROM {unpivot_numeric_sql("received", "day")} GROUP BY day, column_name
UNION ALL
SELECT day, column_name, count(*), count(*) - count(value), NULL, NULL, count(DISTINCT value)
FROM {unpivot_categorical_sql("received", "day")} GROUP BY day, column_name
"""

STREAM_DAILY_MODEL_METRICS = f"""
SELECT *, {ACCURACY_AND_F1}
FROM (SELECT model_name, scored_at::DATE AS day, {CONFUSION_COUNTS} FROM {LABELED_SCORES} GROUP BY ALL)
"""

STREAM_SEGMENT_SIZES = f"""
SELECT recorded_at::DATE AS day, center_id, count(*) AS arrivals, count(income_label) AS classed,
       count(*) FILTER (income_label = 1) AS positives
FROM {ARRIVALS} JOIN {nearest_centers_sql(ARRIVALS, "arrival_id")} USING (arrival_id)
WHERE recorded_at IS NOT NULL AND center_id IS NOT NULL GROUP BY ALL
"""
