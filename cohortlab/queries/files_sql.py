"""Independent DuckDB reference SQL for the exact queries in ``files``."""

from __future__ import annotations

from cohortlab.queries.profiling_sql import pairwise_correlations_sql
from cohortlab.queries.shared_sql import (
    encode_label_sql,
    remove_dots_sql,
    expand_template,
    histogram_sql,
    unpivot_numeric_sql,
    strip_whitespace_sql,
)
from cohortlab.schema import SURVEY_FIELDS

_INTEGER_PATTERN = r"'[+-]?[0-9]+'"
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_NULL_TOKENS = "('', '?', 'NA', 'None', 'NaN', 'null')"

_UNQUOTED = strip_whitespace_sql("""replace(f[2:-2], '""', '"')""")


def _cast_field_sql(position: int, name: str) -> str:
    field_sql = f"answers[{position}]"
    if name == "label":
        return f"nullif({remove_dots_sql(field_sql)}, '')"
    if SURVEY_FIELDS[name] == "int":
        return f"CASE WHEN regexp_full_match({field_sql}, {_INTEGER_PATTERN}) THEN try_cast({field_sql} AS INT) END"
    if SURVEY_FIELDS[name] == "double":
        cast_sql = f"try_cast({field_sql} AS DOUBLE)"
        return f"CASE WHEN regexp_full_match({field_sql}, {_DECIMAL_PATTERN}) AND isfinite({cast_sql}) THEN {cast_sql} END"
    return field_sql


_POSITIONS = {name: position for position, name in enumerate(SURVEY_FIELDS, start=1)}

PARSED_LINES = f"""
split AS (
    SELECT *,
           list_transform(regexp_extract_all(line || ',', '(([^,"]|"[^"]*")*),', 1),
                          lambda f: {strip_whitespace_sql("f")}) AS raw
    FROM survey_lines),
unquoted AS (
    SELECT *, list_transform(raw, lambda f: if(f LIKE '"%"', {_UNQUOTED}, f)) AS fields,
           CASE WHEN {strip_whitespace_sql("line")} = '' THEN 'blank'
                WHEN (length(line) - length(replace(line, '"', ''))) % 2 = 1 THEN 'open_quote'
                WHEN len(raw) > 42 THEN 'too_many_fields' END AS reason
    FROM split),
answered AS MATERIALIZED (
    SELECT *, list_transform(fields, lambda f: if(f IN {_NULL_TOKENS}, NULL, f)) AS answers FROM unquoted),
parsed AS MATERIALIZED (
    SELECT *, {", ".join(f"{_cast_field_sql(position, name)} AS {name}" for name, position in _POSITIONS.items())},
           {encode_label_sql("answers[42]")} AS income_label
    FROM answered),
records AS (SELECT * FROM parsed WHERE reason IS NULL)
"""

INGEST_SURVEY_FILES = (
    f"WITH {PARSED_LINES} SELECT {', '.join(SURVEY_FIELDS)}, income_label FROM records"
)

_HAS_CAST_FAILURE = " OR ".join(
    f"answers[{position}] IS NOT NULL AND {name} IS NULL"
    for name, position in _POSITIONS.items()
    if SURVEY_FIELDS[name] != "string"
)

VALIDATE_SURVEY_LINES = f"""
WITH {PARSED_LINES}
SELECT line_id, file_name,
       CASE WHEN reason IS NOT NULL THEN reason WHEN len(fields) < 42 THEN 'too_few_fields'
            WHEN {_HAS_CAST_FAILURE} THEN 'bad_number' WHEN income_label IS NULL THEN 'bad_label' END AS problem,
       if(reason IN ('blank', 'open_quote'), NULL, len(fields))::INT AS field_count, reason IS NULL AS loaded
FROM parsed WHERE problem IS NOT NULL
"""


def _field_report_sql(name: str) -> str:
    is_string = SURVEY_FIELDS[name] == "string"
    role = {"label": "target", "weight": "weight"}.get(
        name, "categorical" if is_string else "numeric"
    )
    return f"""
    SELECT '{name}' AS column_name, {_POSITIONS[name]} AS position, '{role}' AS role, count({name}) AS present,
           count(*) - present AS missing, 100 * missing / nullif(count(*), 0) AS missing_pct,
           count(*) FILTER (fields[{_POSITIONS[name]}] = '?') AS question_marks,
           {f"count(DISTINCT {name})" if is_string else "NULL::BIGINT"} AS distinct_values,
           {"distinct_values > 20" if role == "categorical" else "NULL::BOOLEAN"} AS high_cardinality,
           {"NULL::DOUBLE" if is_string else f"avg({name})"} AS mean
    FROM records"""


INSPECT_SURVEY_FILES = (
    f"WITH {PARSED_LINES} {' UNION ALL '.join(map(_field_report_sql, SURVEY_FIELDS))}"
)

_LABELED_AGES = unpivot_numeric_sql(
    "records WHERE income_label IS NOT NULL", "income_label", ["age"]
)

EDA_OVERVIEW_JOB = f"""
WITH {PARSED_LINES}
SELECT 'class_counts' AS panel, '' AS series, class::TEXT AS item, count(line_id)::DOUBLE AS value
FROM (VALUES (0), (1)) classes(class) LEFT JOIN records ON class = income_label GROUP BY class
UNION ALL
SELECT 'age_histogram', income_label::TEXT, bin::TEXT, n FROM ({histogram_sql(_LABELED_AGES, "income_label", 50, "n")})
UNION ALL
SELECT 'correlation', column_a, column_b, correlation FROM ({pairwise_correlations_sql("records", "line_id")})
UNION ALL (
    SELECT 'top_education', '', education, count(*) FROM records WHERE education IS NOT NULL
    GROUP BY education ORDER BY count(*) DESC, education LIMIT 10)
"""

LOAD_PARTNER_FILES = f"""
WITH loaded AS (
    SELECT layout_id, column_names, string_split(line, field_sep) AS fields
    FROM partner_lines JOIN partner_layouts USING (layout_id)
    WHERE {strip_whitespace_sql("line")} != '' AND len(fields) <= len(column_names)),
cells AS (
    SELECT layout_id, position, column_name, if({strip_whitespace_sql("raw")} IN {_NULL_TOKENS}, NULL, {strip_whitespace_sql("raw")}) AS value
    FROM (SELECT layout_id, generate_subscripts(column_names, 1)::INT AS position,
                 unnest(column_names) AS column_name, unnest(fields) AS raw FROM loaded))
SELECT layout_id, position, column_name,
       CASE WHEN count(value) = 0 THEN 'decimal' WHEN bool_and(regexp_full_match(value, {_INTEGER_PATTERN})) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, {_DECIMAL_PATTERN})) THEN 'decimal' ELSE 'text' END AS inferred_type,
       CASE WHEN column_name = 'label' THEN 'target' WHEN column_name = 'weight' THEN 'weight'
            WHEN inferred_type = 'text' THEN 'categorical' ELSE 'numeric' END AS role,
       count(value) AS present, count(*) - count(value) AS missing
FROM cells GROUP BY layout_id, position, column_name
"""

MERGE_CORRECTIONS = f"""
WITH winners AS (
    SELECT * FROM arrivals WHERE person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY recorded_at DESC NULLS LAST, arrival_id DESC) = 1)
SELECT person_id, if(person_id IN (SELECT person_id FROM persons), 'updated', 'inserted') AS action, arrival_id,
       district_id, {expand_template("@", SURVEY_FIELDS)}
FROM winners
UNION ALL
SELECT person_id, 'kept', NULL, district_id, {expand_template("@", SURVEY_FIELDS)} FROM persons ANTI JOIN winners USING (person_id)
"""
