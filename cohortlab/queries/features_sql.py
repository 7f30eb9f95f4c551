"""Independent DuckDB reference SQL for the queries in ``features``."""

from __future__ import annotations

from cohortlab.queries.features import SENSITIVE_OR_DATED, SHARE_COLUMNS
from cohortlab.queries.shared_sql import (
    ARRIVALS,
    SCALINGS,
    clean_string_sql,
    expand_template,
    unpivot_numeric_sql,
    z_scores_sql,
    unpivot_categorical_sql,
)
from cohortlab.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

# The distinct values of each categorical feature, with their frequency rank and their count after imputation.
_VOCABULARY_CTES = f"""
counts AS (SELECT field_no, column_name, value, count(*) AS n FROM {unpivot_categorical_sql("persons")} GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (feature ORDER BY value IS NULL, n DESC, value) AS place,
           count(value) OVER feature AS cardinality, sum(n) OVER feature AS records,
           coalesce(sum(n) FILTER (value IS NULL) OVER feature, 0) AS gaps
    FROM counts WINDOW feature AS (PARTITION BY field_no)),
vocabulary AS (
    SELECT field_no, column_name, value, place, cardinality, records, n + if(place = 1, gaps, 0) AS filled
    FROM ranked WHERE value IS NOT NULL),
modes AS (SELECT field_no, column_name, value AS mode, cardinality FROM vocabulary WHERE place = 1),
scalings AS (SELECT * FROM {SCALINGS} WHERE fill IS NOT NULL)
"""

_DICTIONARY_CTES = f"""{_VOCABULARY_CTES},
dictionary AS (
    SELECT (row_number() OVER (ORDER BY block, field_no, category) - 1)::INT AS position,
           concat_ws('_', column_name, category) AS feature_name,
           kind, column_name, category, fill_number, fill_text, center, scale
    FROM (
        SELECT 1 AS block, 'numeric' AS kind, field_no, column_name, fill AS fill_number, center,
               coalesce(deviation, 1) AS scale
        FROM scalings
        UNION ALL BY NAME
        SELECT 2 AS block, 'one_hot' AS kind, field_no, column_name, value AS category, mode AS fill_text
        FROM vocabulary NATURAL JOIN modes WHERE cardinality <= 20
        UNION ALL BY NAME
        SELECT 3 AS block, 'frequency' AS kind, field_no, column_name, mode AS fill_text
        FROM modes WHERE cardinality > 20))
"""


def _feature_vectors_sql(table: str, key: str) -> str:
    return f"""
    WITH {_DICTIONARY_CTES}, records AS (SELECT * FROM {table}),
    texts AS (
        SELECT {key}, column_name, value, filled / vocabulary.records AS share
        FROM (SELECT {key}, column_name, coalesce(value, mode) AS value
              FROM {unpivot_categorical_sql("records", key)} JOIN modes USING (column_name))
        LEFT JOIN vocabulary USING (column_name, value)),
    entries AS (
        SELECT {key}, position, (coalesce(value, fill_number) - center) / scale AS entry, NULL AS unseen_in
        FROM {unpivot_numeric_sql("records", key)} JOIN dictionary USING (column_name)
        UNION ALL
        SELECT {key}, position, if(kind = 'one_hot', (value = category)::DOUBLE, coalesce(share, 0)),
               if(share IS NULL, column_name, NULL)
        FROM texts JOIN dictionary USING (column_name))
    SELECT {key}, list(entry ORDER BY position) AS features, count(DISTINCT unseen_in)::INT AS unseen
    FROM entries GROUP BY ALL
    """


def _frequency_encode_sql(table: str, key: str) -> str:
    def encode_column_sql(name: str) -> str:
        value = name if name == "district_id" else clean_string_sql(name)
        mode = f"(SELECT {value} AS v FROM persons WHERE v IS NOT NULL GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)"
        return f"""(
        SELECT {key}, coalesce(n / (SELECT count(*) FROM persons), 0) AS {SHARE_COLUMNS[name]}
        FROM (SELECT {key}, coalesce({value}, {mode}) AS filled FROM {table})
        LEFT JOIN (SELECT coalesce({value}, {mode}) AS filled, count(*) AS n FROM persons GROUP BY 1) USING (filled))"""

    return "SELECT * FROM " + " NATURAL JOIN ".join(
        map(encode_column_sql, SHARE_COLUMNS)
    )


_FILL_VALUES = {
    name: f"(SELECT fill FROM scalings WHERE column_name = '{name}')"
    for name in NUMERIC_FEATURES
} | {
    name: f"(SELECT mode FROM modes WHERE column_name = '{name}')"
    for name in CATEGORICAL_FEATURES
}

IMPUTE_MISSING_VALUES = f"""
WITH {_VOCABULARY_CTES},
given AS (SELECT * REPLACE ({expand_template(clean_string_sql("@") + " AS @", CATEGORICAL_FEATURES)}) FROM persons),
filled AS (
    SELECT person_id, {", ".join(f"coalesce({name}, {_FILL_VALUES[name]}) AS {name}" for name in FEATURES)} FROM given)
SELECT filled.*, {expand_template("(given.@ IS NULL AND filled.@ IS NOT NULL)::INT", FEATURES, " + ")} AS cells_filled
FROM filled JOIN given USING (person_id)
"""

STANDARDIZE_NUMERIC = f"""
SELECT person_id, {expand_template("max(z) FILTER (field_no = #) AS @", NUMERIC_FEATURES)}
FROM {z_scores_sql("persons", "person_id")} GROUP BY person_id
"""

ONE_HOT_ENCODE = f"""
WITH {_VOCABULARY_CTES},
indicators AS (
    SELECT field_no, value, (row_number() OVER (ORDER BY field_no, value) - 1)::INT AS position
    FROM vocabulary WHERE cardinality <= 20)
SELECT person_id, (SELECT count(*) FROM indicators)::INT AS width,
       coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS hot_positions
FROM (SELECT person_id, field_no, coalesce(value, mode) AS value
      FROM {unpivot_categorical_sql("persons", "person_id")} LEFT JOIN modes USING (field_no))
LEFT JOIN indicators USING (field_no, value) GROUP BY person_id
"""

POOL_RARE_CATEGORIES = f"""
WITH {_VOCABULARY_CTES},
slots AS (
    SELECT column_name, if(cardinality <= 20 OR place <= 19, value, NULL) AS category,
           count(*) AS values_held, sum(filled)::BIGINT AS persons
    FROM vocabulary GROUP BY ALL)
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY category NULLS LAST) - 1)::INT AS slot,
       category, values_held, persons
FROM slots
"""

FREQUENCY_ENCODE_BATCH = _frequency_encode_sql("persons", "person_id")

FREQUENCY_ENCODE_FITTED = _frequency_encode_sql(ARRIVALS, "arrival_id")

FIT_FEATURE_DICTIONARY = f"WITH {_DICTIONARY_CTES} SELECT * FROM dictionary"

FEATURE_MATRIX = (
    f"SELECT person_id, features FROM ({_feature_vectors_sql('persons', 'person_id')})"
)

TRANSFORM_NEW_RECORDS = _feature_vectors_sql(ARRIVALS, "arrival_id")

PREPARE_WITH_OPTIONS = f"""
WITH {_VOCABULARY_CTES},
records AS (
    SELECT 'persons' AS origin, person_id AS record_id, {", ".join(FEATURES)} FROM persons
    UNION SELECT 'arrivals', arrival_id, {", ".join(FEATURES)} FROM arrivals),
slots AS (
    SELECT field_no, if(cardinality <= 12 OR place <= 11, value, NULL) AS category, list(value) AS held
    FROM vocabulary WHERE cardinality <= 50 GROUP BY ALL),
texts AS (
    SELECT origin, record_id, field_no, column_name, cardinality, coalesce(value, mode) AS value
    FROM {unpivot_categorical_sql("records", "origin, record_id")} NATURAL JOIN modes),
entries AS (
    SELECT origin, record_id, 1 AS block, field_no, column_name, NULL AS category,
           (coalesce(value, fill) - center) / coalesce(deviation, 1) AS entry
    FROM {unpivot_numeric_sql("records", "origin, record_id")} NATURAL JOIN scalings
    UNION ALL
    SELECT origin, record_id, 2, field_no, column_name, category, list_contains(held, value)::DOUBLE
    FROM texts JOIN slots USING (field_no)
    UNION ALL
    SELECT origin, record_id, 3, field_no, column_name, NULL, coalesce(filled / vocabulary.records, 0)
    FROM texts NATURAL LEFT JOIN vocabulary WHERE cardinality > 50)
SELECT origin, record_id, list(entry ORDER BY block, field_no, category NULLS LAST) AS features
FROM entries WHERE column_name NOT IN {SENSITIVE_OR_DATED} GROUP BY ALL
"""
