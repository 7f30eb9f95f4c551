"""Survey record schema and column roles."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

LABEL = "label"
WEIGHT = "weight"
YEAR = "survey_year"
TARGET = "income_label"

# The 42 fields of a record, in file order, with their SQL types.
SURVEY_FIELDS = {
    "age": "int",
    "class_of_worker": "string",
    "detailed_industry_recode": "int",
    "detailed_occupation_recode": "int",
    "education": "string",
    "wage_per_hour": "int",
    "enroll_in_edu_inst_last_wk": "string",
    "marital_stat": "string",
    "major_industry_code": "string",
    "major_occupation_code": "string",
    "race": "string",
    "hispanic_origin": "string",
    "sex": "string",
    "member_of_a_labor_union": "string",
    "reason_for_unemployment": "string",
    "full_or_part_time_employment_stat": "string",
    "capital_gains": "int",
    "capital_losses": "int",
    "dividends_from_stocks": "int",
    "tax_filer_stat": "string",
    "region_of_previous_residence": "string",
    "state_of_previous_residence": "string",
    "detailed_household_and_family_stat": "string",
    "detailed_household_summary_in_household": "string",
    "weight": "double",
    "migration_code_change_in_msa": "string",
    "migration_code_change_in_reg": "string",
    "migration_code_move_within_reg": "string",
    "live_in_this_house_1_year_ago": "string",
    "migration_prev_res_in_sunbelt": "string",
    "num_persons_worked_for_employer": "int",
    "family_members_under_18": "string",
    "country_of_birth_father": "string",
    "country_of_birth_mother": "string",
    "country_of_birth_self": "string",
    "citizenship": "string",
    "own_business_or_self_employed": "int",
    "fill_inc_questionnaire_for_veterans_admin": "string",
    "veterans_benefits": "int",
    "weeks_worked_in_year": "int",
    "survey_year": "int",
    "label": "string",
}

FEATURES = tuple(name for name in SURVEY_FIELDS if name not in (LABEL, WEIGHT))
NUMERIC_FEATURES = tuple(name for name in FEATURES if SURVEY_FIELDS[name] != "string")
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if SURVEY_FIELDS[name] == "string"
)

# A categorical feature with more distinct values than this has high cardinality.
CARDINALITY_LIMIT = 20

DEFAULT_SEED = 42

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "decimal", "float", "double")


@dataclass(frozen=True)
class FeatureRoles:
    """A table's numeric and categorical feature columns, with settings for categorical encoding.

    Features with at most ``cardinality_limit`` categories are one-hot encoded into up to ``max_indicators`` columns,
    with the rarest categories grouped into the last if needed. Higher-cardinality features are frequency encoded.
    """

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    cardinality_limit: int = CARDINALITY_LIMIT
    max_indicators: int = CARDINALITY_LIMIT

    def __post_init__(self) -> None:
        if self.cardinality_limit < 0 or self.max_indicators < 1:
            raise ValueError(
                "cardinality_limit cannot be negative, and max_indicators must be at least 1."
            )

    @classmethod
    def from_types(
        cls, dtypes: Iterable[tuple[str, str]], exclude: Iterable[str] = ()
    ) -> FeatureRoles:
        """Infer feature roles from (name, SQL type) pairs, such as a DataFrame's ``dtypes``.

        The label, target, weight and ``exclude`` columns are skipped, as are unsupported types such as dates.
        """
        excluded_cols = {LABEL, TARGET, WEIGHT, *exclude}
        base_types = {
            name: sql_type.partition("(")[0]
            for name, sql_type in dtypes
            if name not in excluded_cols
        }
        return cls(
            numeric=tuple(
                name
                for name, base_type in base_types.items()
                if base_type in NUMERIC_TYPES
            ),
            categorical=tuple(
                name for name, base_type in base_types.items() if base_type == "string"
            ),
        )

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def without(self, drop_cols: Collection[str]) -> FeatureRoles:
        """Return a copy without the features in ``drop_cols``."""
        if unknown := set(drop_cols) - set(self.features):
            raise ValueError(
                f"These are no features, so they cannot be dropped: {sorted(unknown)}."
            )
        return replace(
            self,
            numeric=tuple(name for name in self.numeric if name not in drop_cols),
            categorical=tuple(
                name for name in self.categorical if name not in drop_cols
            ),
        )


SURVEY_ROLES = FeatureRoles(NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def get_column_role(name: str, is_string: bool) -> str:
    """Return a column's role: ``target``, ``weight``, ``categorical`` or ``numeric``."""
    return {LABEL: "target", WEIGHT: "weight"}.get(
        name, "categorical" if is_string else "numeric"
    )
