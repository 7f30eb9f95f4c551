"""Small test tables where nearly every row is an edge case. All data, including malformed lines, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from cohortlab.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SURVEY_FIELDS
from tests.support import write_data_dir

NUM_PERSONS = 240
START_TIME = datetime(2025, 1, 29, 23, 30)

MISSING_VALUES = [None, "", "?", " ? ", "\t", "\u3000 "]
# The last two values sort differently by code point than by UTF-16 code unit.
CATEGORY_VALUES = [
    "a",
    "A",
    " a",
    "a\xa0",
    "\xe9",
    "\xe9",
    "NA",
    "N/A",
    "it's",
    'say "so", then',
    "b\\",
    "\uff5e",
    "\U0001f600",
]
LABELS = [
    "- 50000.",
    "- 50000",
    "\t- 50000.\xa0",
    "50000+.",
    "50000+ .",
    "5.0000+",
    "-50000.",
    "?.",
    ".",
    "?",
    None,
]
WEIGHTS = [1.5, 20.25, 300.0, 0.0, -1.0, math.nan, math.inf, None]
EDGE_CASE_NUMBERS = [
    "12k",
    "+7",
    "1.5",
    "1e3",
    ".5",
    "1e999",
    "2147483648",
    "007",
    "0x1F",
    "1d",
    '"4"',
    "\u0663",
]


def answers(rng: random.Random, index: int) -> dict:
    record = {
        name: rng.choice([None, 0, 0, 1, -3, 7, rng.randint(-50_000, 50_000)])
        for name in NUMERIC_FEATURES
    }
    record |= {
        name: rng.choice(CATEGORY_VALUES + MISSING_VALUES)
        for name in CATEGORICAL_FEATURES
    }
    return record | {
        "age": rng.choice([None, *range(0, 110, 3)]),
        "capital_losses": None,
        "veterans_benefits": rng.choice([2, None]),
        "dividends_from_stocks": rng.choice([2**31 - 1, -(2**31), 0, 5]),
        "survey_year": rng.choice([2023, 2023, 2024, None]),
        "race": rng.choice(MISSING_VALUES),
        "sex": ["Woman", "Man"][index % 2],
        "education": f"level {index % 19}",
        "major_occupation_code": f"job {index % 20}",
        "major_industry_code": rng.choice([f"trade {index % 21}"] * 9 + ["?"]),
        "country_of_birth_self": rng.choice(
            ["Home", "Home", None, f"Other {index}", "Other " + "x" * 3000]
        ),
        "weight": rng.choice(WEIGHTS),
        "label": rng.choice(LABELS),
    }


def persons(rng: random.Random) -> list[dict]:
    districts = [9, 10, None, 3, 9, 10]
    return [
        {"person_id": n, "district_id": districts[n % 6], **answers(rng, n)}
        for n in range(1, NUM_PERSONS + 1)
    ]


def arrivals(rng: random.Random) -> list[dict]:
    rows = [
        {
            "arrival_id": n,
            "person_id": rng.choice(
                [
                    1,
                    1,
                    None,
                    rng.randint(1, 20),
                    rng.randint(NUM_PERSONS, NUM_PERSONS + 20),
                ]
            ),
            "district_id": rng.choice([9, 77, None]),
            "recorded_at": rng.choice(
                [
                    None,
                    START_TIME,
                    START_TIME - timedelta(days=400),
                    START_TIME + timedelta(hours=n),
                ]
            ),
            "received_at": START_TIME + timedelta(hours=n),
            **answers(rng, n),
            "race": rng.choice(["Newly asked", None]),
            "sex": rng.choice(["Man", "Other", "?"]),
            "major_industry_code": rng.choice(["trade 1", "new trade", ""]),
            "veterans_benefits": rng.choice([1, 2]),
            "capital_losses": rng.choice([40, None]),
        }
        for n in range(120)
    ]
    return rows + rng.choices(rows, k=30)


def score_log(rng: random.Random) -> list[dict]:
    score_generators = {
        "smooth": rng.random,
        "Coarse": lambda: rng.choice([0.0, -0.0, 0.25, 0.5, 1.0]),
        "constant": lambda: 0.5,
        "crowded": lambda: 0.3 + rng.random() * 1e-9,
        "broken": lambda: rng.choice([None, math.nan, math.inf, -1.0, 37.5]),
        "probe": rng.random,
    }
    rows = []
    for n in range(900):
        model = rng.choice(list(score_generators))
        person_id = (
            1
            if model == "probe"
            else rng.choice([None, 9999, *[rng.randint(1, NUM_PERSONS)] * 8])
        )
        scored_at = START_TIME + timedelta(days=rng.randint(0, 4))
        score = score_generators[model]()
        rows.append(
            {
                "score_id": n,
                "person_id": person_id,
                "model_name": model,
                "score": score,
                "scored_at": scored_at,
            }
        )
    return rows + rng.choices(rows, k=100)


def segment_members(rng: random.Random) -> list[dict]:
    rows = [
        {"person_id": n, "segment_id": rng.choice([0, 0, 1, -5, None])}
        for n in range(2, NUM_PERSONS + 10)
    ]
    return [{"person_id": 1, "segment_id": 2**40}, *rows, *rows[:20]]


def make_survey_line(rng: random.Random, index: int) -> str:
    def format_field(name: str, value) -> str:
        if SURVEY_FIELDS[name] != "string" and rng.random() < 0.04:
            return rng.choice(EDGE_CASE_NUMBERS)
        if value is None:
            return rng.choice(["", "NA", "None", "NaN", "null", "?", '""', '" ? "'])
        text = str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.02
            else text
        )

    record = answers(rng, index)
    fields = [format_field(name, record[name]) for name in SURVEY_FIELDS]
    line = rng.choice([", ", ","]).join(fields)
    truncated = ",".join(fields[:7])
    header = ", ".join(SURVEY_FIELDS)
    malformed_lines = [
        "",
        " \t\xa0\r",
        line + ",",
        line + line,
        '"' + line,
        truncated,
        header,
        ",",
    ]
    return (
        rng.choice(malformed_lines)
        if rng.random() < 0.2
        else line + rng.choice(["", "\r"])
    )


PARTNER_LAYOUTS = [
    {
        "layout_id": 1,
        "field_sep": "|",
        "column_names": ["age (yrs.)", "it's", "spare", "big", "weight", "label"],
    },
    {
        "layout_id": 2,
        "field_sep": "\t",
        "column_names": ["label", "a`b", "A`B", "line_id"],
    },
    {"layout_id": 3, "field_sep": ".*", "column_names": ["x", "y", "never sent"]},
    {"layout_id": 4, "field_sep": ",", "column_names": ["unused"]},
]


def make_partner_line(rng: random.Random) -> tuple[int | None, str]:
    age = rng.randint(18, 80)
    label = "50000+." if age > 60 else rng.choice(["- 50000.", " - 50000", "?"])
    category = rng.choice(["a", " b ", "?", "7"])
    weight = rng.choice(["2.5", "-1", "heavy", ""])
    pipe_line = f"{age}|{category}|NA|{10**25 + age}|{weight}|{label}"
    tab_line = f"{label}\t{rng.choice(['1e3', '.5', '+2'])}\t{rng.choice(['70+', '30'])}\t{age}"
    valid_cases = [(1, pipe_line), (2, tab_line), (3, f"{age}.*-{age}")]
    edge_cases = [
        (1, pipe_line + "|"),
        (1, str(age)),
        (2, "\t\t"),
        (None, pipe_line),
        (8, pipe_line),
        (None, " "),
    ]
    return rng.choice(edge_cases if rng.random() < 0.15 else valid_cases)


SCORECARD = [
    ("intercept", None, None, -0.5, None),
    ("intercept", "age", None, 0.25, None),
    ("numeric", "age", None, 0.01, 35.0),
    ("numeric", "age", None, 0.02, None),
    ("numeric", "capital_losses", None, 0.003, -10.0),
    ("numeric", "capital_gains", None, math.inf, 0.0),
    ("numeric", "wage_per_hour", None, 1.0, math.nan),
    ("numeric", "weight", None, 1.0, 0.0),
    ("numeric", "sex", None, 1.0, 1.0),
    ("category", "citizenship", "a", 0.7, None),
    ("category", "citizenship", "a", -2.1, None),
    ("category", "citizenship", "?", -3.0, None),
    ("category", "citizenship", "", -1.0, None),
    ("category", "citizenship", None, 9.0, None),
    ("category", "tax_filer_stat", "it's", -1.25, None),
    ("category", "label", "50000+.", 9.0, None),
    ("category", "age", "3", 9.0, None),
    ("spline", "age", None, 9.0, None),
]

CENTERS = {
    7: [0.5] * 12,
    4: [0.5] * 12,
    2: [-0.5, 0.25] * 6,
    5: [90.0] * 12,
    1: [0.0] * 11,
    3: [math.nan] + [0.0] * 11,
    6: [None] + [0.0] * 11,
}


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(11)
    person_rows = persons(rng)
    person_rows[0] |= {"label": "- 50000.", "age": 30}
    term_columns = ("term_kind", "field_name", "category", "coefficient", "fill_value")
    write_data_dir(
        data_dir,
        persons=person_rows,
        arrivals=arrivals(rng),
        score_log=score_log(rng),
        segment_members=segment_members(rng),
        survey_lines=[
            {
                "line_id": n,
                "file_name": f"f{n // 100}",
                "line": make_survey_line(rng, n),
            }
            for n in range(300)
        ],
        partner_lines=[
            dict(zip(("line_id", "layout_id", "line"), (n, *make_partner_line(rng))))
            for n in range(400)
        ],
        partner_layouts=PARTNER_LAYOUTS,
        scorecard=[
            {"term_id": n, **dict(zip(term_columns, term))}
            for n, term in enumerate(SCORECARD)
        ],
        segment_centers=[
            {"center_id": center_id, "center": center}
            for center_id, center in CENTERS.items()
        ],
    )
