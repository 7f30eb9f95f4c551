"""Independent DuckDB SQL reference implementations of the ``segmentation`` queries that need no model fitting."""

from __future__ import annotations

from cohortlab.queries.shared_sql import (
    PERSONS,
    clean_string_sql,
    expand_template,
    histogram_sql,
    nearest_centers_sql,
    unpivot_numeric_sql,
    z_scores_sql,
    unpivot_categorical_sql,
)
from cohortlab.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_MEMBERS = f"""(
    SELECT * FROM {PERSONS}
    JOIN (SELECT DISTINCT * FROM segment_members WHERE segment_id IS NOT NULL) USING (person_id))"""

_INCOME_AND_TIER = """
    100 * sum(income_label) / count(income_label) AS high_income_pct,
    CASE WHEN high_income_pct > 10 THEN 'premium' WHEN high_income_pct > 3 THEN 'mid' ELSE 'value' END AS tier"""

# Histogram entries are sorted by key, so taking the first maximum breaks ties in favor of the smallest value.
_COUNTS = f"histogram({clean_string_sql('@')})"
_MODE = f"map_keys({_COUNTS})[list_position(map_values({_COUNTS}), list_max(map_values({_COUNTS})))]"

ASSIGN_NEAREST_CENTER = f"SELECT * FROM {nearest_centers_sql('persons', 'person_id')}"

SEGMENT_INERTIA = f"""
SELECT segment_id, max(n) AS members, list(mean ORDER BY field_no) AS centroid, sum(squares) AS inertia,
       sum(sum(squares)) OVER () AS total_inertia
FROM (
    SELECT segment_id, field_no, mean, count(*) AS n, sum((z - mean) ^ 2) AS squares
    FROM (SELECT segment_id, field_no, z, avg(z) OVER (PARTITION BY segment_id, field_no) AS mean
          FROM {z_scores_sql(_MEMBERS, "segment_id")})
    GROUP BY ALL)
GROUP BY segment_id
"""

SEGMENT_INCOME_MIX = f"""
SELECT segment_id, count(*) AS members, 100 * count(*) / sum(count(*)) OVER () AS population_pct,
       count(income_label) AS classed, avg(income_label) AS high_income_share, 1 - avg(income_label) AS low_income_share
FROM {_MEMBERS} GROUP BY segment_id
"""

SEGMENT_NUMERIC_MEANS = f"""
SELECT segment_id, column_name, mean,
       CASE WHEN field_no < 6 THEN coalesce(
           (mean - min(mean) OVER feature) / nullif(max(mean) OVER feature - min(mean) OVER feature, 0), mean)
       END AS normalized
FROM (SELECT segment_id, field_no, column_name, round_even(100 * sum(value) / count(value), 0) / 100 AS mean
      FROM {unpivot_numeric_sql(_MEMBERS, "segment_id")} GROUP BY ALL)
WINDOW feature AS (PARTITION BY field_no)
"""

SEGMENT_MODES = f"""
SELECT segment_id, column_name, coalesce(value, 'N/A') AS top_value, count(value) AS top_count
FROM {unpivot_categorical_sql(_MEMBERS, "segment_id", CATEGORICAL_FEATURES[:10])} GROUP BY segment_id, column_name, value
QUALIFY row_number() OVER (PARTITION BY segment_id, column_name ORDER BY top_count DESC, value) = 1
"""

SEGMENT_RECOMMENDATIONS = f"""
SELECT segment_id, count(*) AS size, 100 * count(*) / sum(count(*)) OVER () AS population_pct, {_INCOME_AND_TIER},
       {expand_template(_MODE + " AS top_@", CATEGORICAL_FEATURES[:5])}, {expand_template("avg(@) AS mean_@", NUMERIC_FEATURES[:5])}
FROM {_MEMBERS} WHERE income_label IS NOT NULL GROUP BY segment_id
"""

SEGMENT_AGE_HISTOGRAM = histogram_sql(
    unpivot_numeric_sql(_MEMBERS, "segment_id", ["age"]), "segment_id", 40, "members"
)

DISTRICT_PROFILES = f"""
SELECT district_id, count(*) AS persons, count(income_label) AS classed, {_INCOME_AND_TIER},
       avg(age) AS mean_age, avg(wage_per_hour) AS mean_wage_per_hour,
       {expand_template(f"coalesce({_MODE}, 'N/A') AS top_@", ["education", "major_occupation_code"])}
FROM {PERSONS} WHERE district_id IS NOT NULL GROUP BY district_id
"""

TOP_PROSPECTS_PER_SEGMENT = f"""
WITH latest AS (
    SELECT * FROM score_log WHERE score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY model_name, person_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT model_name, segment_id,
       (row_number() OVER (PARTITION BY model_name, segment_id ORDER BY score DESC, person_id))::INT AS rank,
       person_id, score
FROM latest JOIN {_MEMBERS} USING (person_id) QUALIFY rank <= 100
"""
