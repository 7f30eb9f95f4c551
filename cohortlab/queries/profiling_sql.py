"""Independent DuckDB reference SQL for the queries in ``profiling``."""

from __future__ import annotations

from cohortlab.queries.shared_sql import (
    ARRIVALS,
    LABELED_PERSONS,
    PERSONS,
    clean_string_sql,
    remove_dots_sql,
    expand_template,
    histogram_sql,
    unpivot_numeric_sql,
    union_all_sql,
    strip_whitespace_sql,
    unpivot_categorical_sql,
)
from cohortlab.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_TEXT_FIELDS = (*CATEGORICAL_FEATURES, "label")
_NUMERIC_FIELDS = (*NUMERIC_FEATURES, "weight")

_TEXT_MISSING_COUNTS = union_all_sql(
    f"""SELECT '@' AS column_name, count(*) AS records, count(*) - count(@) AS nulls,
        count(*) FILTER ({strip_whitespace_sql("@")} = '') AS blanks, count(*) FILTER ({strip_whitespace_sql("@")} = '?') AS question_marks
        FROM persons""",
    _TEXT_FIELDS,
)
_NUMERIC_MISSING_COUNTS = union_all_sql(
    "SELECT '@', count(*), count(*) FILTER (@ IS NULL OR isnan(@::DOUBLE)), 0, 0 FROM persons",
    _NUMERIC_FIELDS,
)
_MISSING_COUNTS = f"(SELECT *, nulls + blanks + question_marks AS missing FROM ({_TEXT_MISSING_COUNTS} UNION ALL {_NUMERIC_MISSING_COUNTS}))"


def pairwise_correlations_sql(table: str, key: str) -> str:
    unpivoted = unpivot_numeric_sql(table, key, NUMERIC_FEATURES[:10])
    return f"""
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
           nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM {unpivoted} a JOIN {unpivoted} b USING ({key}) GROUP BY ALL
    """


TABLE_SHAPE = f"""
SELECT max(records) AS records, count(*)::INT AS fields, sum(question_marks)::BIGINT AS question_marks,
       count(*) FILTER (missing > 0) AS fields_with_gaps
FROM {_MISSING_COUNTS}
"""

FIRST_RECORDS = "SELECT * FROM persons ORDER BY person_id LIMIT 5"

CLEAN_RECORDS = f"""
SELECT * EXCLUDE (district_id)
       REPLACE ({expand_template(clean_string_sql("@") + " AS @", _TEXT_FIELDS)}, if(isnan(weight), NULL, weight) AS weight),
       {expand_template(f"({strip_whitespace_sql('@')} IS NOT DISTINCT FROM '?')::INT", _TEXT_FIELDS, " + ")} AS question_marks
FROM persons
"""

DESCRIBE_NUMERIC = f"""
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS maximum
FROM {unpivot_numeric_sql("persons", names=_NUMERIC_FIELDS)} GROUP BY ALL
"""

DESCRIBE_CATEGORICAL = f"""
SELECT column_name, coalesce(sum(hits) FILTER (value IS NOT NULL), 0)::BIGINT AS n, count(value) AS distinct_values,
       first(value ORDER BY hits DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(hits) FILTER (value IS NOT NULL) AS top_count, count(value) > 20 AS high_cardinality
FROM (SELECT column_name, value, count(*) AS hits FROM {unpivot_categorical_sql("persons")} GROUP BY ALL) GROUP BY ALL
"""

MISSING_VALUE_REPORT = f"""
SELECT column_name, nulls, blanks, question_marks, missing, 100 * missing / records AS missing_pct,
       (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS rank
FROM {_MISSING_COUNTS} WHERE missing > 0
"""

TOP_CATEGORY_VALUES = f"""
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value))::INT AS rank, value,
       n AS persons, n / sum(n) OVER (PARTITION BY column_name) AS share
FROM (SELECT column_name, value, count(*) AS n FROM {unpivot_categorical_sql("persons")} WHERE value IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 5
"""

ENCODE_INCOME_LABEL = f"""
SELECT person_id, {clean_string_sql(remove_dots_sql("label"))} AS label_clean, income_label, income_label IS NULL AS rejected
FROM {PERSONS}
"""

LABEL_BALANCE = f"""
SELECT coalesce(label_clean, '') AS label_clean, income_label, count(*) AS persons,
       count(*) / (SELECT count(*) FROM persons) AS share_of_all,
       nullif(count(income_label), 0) / (SELECT count(*) FROM {LABELED_PERSONS}) AS class_share
FROM ({ENCODE_INCOME_LABEL}) GROUP BY 1, 2
"""

HISTOGRAMS_BY_CLASS = histogram_sql(
    unpivot_numeric_sql(LABELED_PERSONS, "income_label"),
    "column_name, income_label",
    50,
    "persons",
)

CORRELATION_MATRIX = pairwise_correlations_sql("persons", "person_id")

INCOME_RATE_BY_CATEGORY = f"""
SELECT column_name, coalesce(value, '') AS value, count(*) AS persons, count(income_label) AS classed,
       count(*) FILTER (income_label = 1) AS positives, avg(income_label) AS high_income_share
FROM {unpivot_categorical_sql(PERSONS, "income_label")} GROUP BY ALL
"""

CATEGORY_SHIFT_REPORT = f"""
WITH counts AS (
    SELECT column_name, coalesce(value, '') AS value, count(*) FILTER (NOT is_new) AS stored,
           count(*) FILTER (is_new) AS arrived
    FROM ({unpivot_categorical_sql("persons", "false AS is_new")} UNION ALL {unpivot_categorical_sql(ARRIVALS, "true")}) GROUP BY ALL)
SELECT *, stored / nullif((SELECT count(*) FROM persons), 0) AS stored_share,
       arrived / nullif((SELECT count(DISTINCT arrival_id) FROM arrivals), 0) AS arrived_share,
       stored = 0 AND value != '' AS unseen
FROM counts
"""
