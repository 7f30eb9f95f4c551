"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Iterable

from cohortlab.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def strip_whitespace_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean_string_sql(expr: str) -> str:
    return f"nullif(nullif({strip_whitespace_sql(expr)}, ''), '?')"


def remove_dots_sql(label: str) -> str:
    return strip_whitespace_sql(f"replace({label}, '.', '')")


def encode_label_sql(label: str) -> str:
    return (
        f"CASE {remove_dots_sql(label)} WHEN '- 50000' THEN 0 WHEN '50000+' THEN 1 END"
    )


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` for each name, replacing ``@`` with the name and ``#`` with its zero-based index."""
    return separator.join(
        template.replace("@", name).replace("#", str(index))
        for index, name in enumerate(names)
    )


def union_all_sql(template: str, names: Iterable[str]) -> str:
    return "(" + expand_template(template, names, " UNION ALL ") + ")"


def unpivot_categorical_sql(
    table: str,
    keep: str = "NULL AS unused",
    names: Iterable[str] = CATEGORICAL_FEATURES,
) -> str:
    """Build SQL to unpivot categorical features into ``field_no``, ``column_name`` and a cleaned ``value``."""
    return union_all_sql(
        f"SELECT {keep}, # AS field_no, '@' AS column_name, {clean_string_sql('@')} AS value FROM {table}",
        names,
    )


def unpivot_numeric_sql(
    table: str, keep: str = "NULL AS unused", names: Iterable[str] = NUMERIC_FEATURES
) -> str:
    """Build SQL to unpivot numeric features into ``field_no``, ``column_name`` and ``value`` (null if not finite)."""
    value_expr = "CASE WHEN isfinite(@::DOUBLE) THEN @::DOUBLE END"
    return union_all_sql(
        f"SELECT {keep}, # AS field_no, '@' AS column_name, {value_expr} AS value FROM {table}",
        names,
    )


def histogram_sql(table: str, group_key: str, num_bins: int, count_col: str) -> str:
    """Build SQL to count non-null ``value`` rows in equal-width bins over each group's own range."""
    return f"""
    WITH given AS (SELECT * FROM {table} WHERE value IS NOT NULL),
    ranges AS (
        SELECT {group_key}, min(value) - 0.5 * (min(value) = max(value))::INT AS lo,
               max(value) + 0.5 * (min(value) = max(value))::INT AS hi
        FROM given GROUP BY ALL),
    counts AS (
        SELECT {group_key}, least(floor({num_bins} * (value - lo) / (hi - lo)), {num_bins - 1})::INT AS bin, count(*) AS n
        FROM given JOIN ranges USING ({group_key}) GROUP BY ALL)
    SELECT {group_key}, bin, lo + (hi - lo) * bin / {num_bins} AS bin_start, lo + (hi - lo) * (bin + 1) / {num_bins} AS bin_end,
           coalesce(n, 0) AS {count_col}
    FROM (SELECT *, unnest(range({num_bins}))::INT AS bin FROM ranges) LEFT JOIN counts USING ({group_key}, bin)
    """


PERSONS = f"(SELECT *, {encode_label_sql('label')} AS income_label FROM persons)"
LABELED_PERSONS = f"(SELECT * FROM {PERSONS} WHERE income_label IS NOT NULL)"
ARRIVALS = (
    f"(SELECT DISTINCT *, {encode_label_sql('label')} AS income_label FROM arrivals)"
)

LABELED_SCORES = f"""(
    SELECT model_name, district_id, scored_at, score, income_label AS actual, (score > 0.5)::INT AS predicted
    FROM (SELECT DISTINCT * FROM score_log) JOIN {LABELED_PERSONS} USING (person_id)
    WHERE score BETWEEN 0 AND 1)"""

CONFUSION_COUNTS = """
    count(*) FILTER (actual = 1 AND predicted = 1) AS tp, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
    count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 0 AND predicted = 0) AS tn"""

ACCURACY_AND_F1 = "(tp + tn) / (tp + fp + fn + tn) AS accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"

SCALINGS = f"""(
    SELECT field_no, column_name, fill, avg(coalesce(value, fill)) AS center,
           CASE WHEN min(value) < max(value) THEN stddev_pop(coalesce(value, fill)) END AS deviation
    FROM (SELECT *, median(value) OVER (PARTITION BY field_no) AS fill FROM {unpivot_numeric_sql("persons")})
    GROUP BY ALL)"""


def z_scores_sql(table: str, key: str) -> str:
    """Build SQL for ``key``, ``field_no`` and each numeric feature's z-score ``z``, with scaling fitted on persons."""
    return f"""(
    SELECT {key}, field_no, coalesce((coalesce(value, fill) - center) / deviation, 0) AS z
    FROM {unpivot_numeric_sql(table, key)} LEFT JOIN {SCALINGS} USING (field_no))"""


def nearest_centers_sql(table: str, key: str) -> str:
    return f"""(
    SELECT {key}, center_id, sum((z - coordinate) ^ 2 ORDER BY field_no) AS squared_distance
    FROM {z_scores_sql(table, key)} LEFT JOIN (
        SELECT center_id, unnest(center) AS coordinate, unnest(range(12)) AS field_no FROM segment_centers
        WHERE len(center) = 12 AND len(list_filter(center, lambda x: isfinite(x))) = 12) USING (field_no)
    GROUP BY {key}, center_id
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY squared_distance, center_id) = 1)"""


def scorecard_scores_sql(table: str, key: str, keep: str) -> str:
    categories_sql = union_all_sql(
        f"SELECT {key}, '@' AS column_name, {strip_whitespace_sql('@')} AS value FROM records",
        CATEGORICAL_FEATURES,
    )
    return f"""
    WITH records AS (SELECT * FROM {table}),
    terms AS (SELECT * FROM scorecard WHERE isfinite(coefficient) AND isfinite(coalesce(fill_value, 0))),
    effects AS (
        SELECT {key}, coefficient * coalesce(value, fill_value, 0) AS effect
        FROM {unpivot_numeric_sql("records", key)} JOIN terms ON term_kind = 'numeric' AND field_name = column_name
        UNION ALL
        SELECT {key}, coefficient
        FROM {categories_sql} JOIN terms ON term_kind = 'category' AND field_name = column_name AND category = value),
    summed AS (
        SELECT {keep}, coalesce(sum(effect), 0)
               + (SELECT coalesce(sum(coefficient), 0) FROM terms WHERE term_kind = 'intercept') AS log_odds
        FROM records LEFT JOIN effects USING ({key}) GROUP BY {keep})
    SELECT *, 1 / (1 + exp(-log_odds)) AS probability, (log_odds > 0)::INT AS predicted FROM summed
    """
