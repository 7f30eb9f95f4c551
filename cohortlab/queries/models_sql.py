"""Independent DuckDB reference SQL for the query in ``models`` that requires no model fitting."""

from cohortlab.queries.shared_sql import scorecard_scores_sql

APPLY_SCORECARD = scorecard_scores_sql("persons", "person_id", "person_id")
