"""Synthetic labelled training data for the PII tagger. Every name, address and number is made up.

Each line is filler text with a few templated phrases: PII in formats that the regex patterns miss, and hard
negatives that only resemble PII. To improve the tagger, add labelled lines from your own corpus with the same schema.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from cohortlab.runtime.bounded import create_local_dataframe

EXAMPLE_SCHEMA = "text string, spans array<struct<kind:string,start:int,end:int>>"

# In a template, <kind|...> marks a span. Placeholders: # is a digit, % a hexadecimal digit, ^ an uppercase letter,
# ~ a word and * a title-case word.
PII_TEMPLATES = (
    "<email|~.~@~.com>",
    "<email|~.##@~#.~.org>",
    "<email|~@~>",
    "<email|~ [at] ~ [dot] com>",
    "<email|~.~ (at) ~.org>",
    "<ip|###.##.#.###>",
    "<ip|##.###.###.##>",
    "<ip|%%%%:%%%:%%%%:%%%%:%%:%%%%:%%%:%%%%>",
    "<card|################>",
    "<card|#### #### #### ####>",
    "card <card|####-####-####-####>",
    "<phone|+# (###) ###-####>",
    "<phone|+## ## #### ####>",
    "<phone|(###) ###-####>",
    "<phone|###-###-####>",
    "<phone|###.###.####>",
    "phone: <phone|##########>",
    "call <phone|###-####>",
    "Tel. <phone|#### ######>",
    "<national_id|###-##-####>",
    "SSN: <national_id|#########>",
    "passport <national_id|^########>",
    "Mr. <name|*> ~",
    "Mrs. <name|*>,",
    "Dr. <name|* *>",
    "Ms <name|* *>",
    "my name is <name|* *>",
    "Name: <name|* *>",
    "<address|## * Street>",
    "<address|#### * * Avenue>",
    "<address|### * Road>",
)
NON_PII_TEMPLATES = (
    "in ####",
    "####-####",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##:##",
    "#",
    "## ~",
    "### *",
    "## * *",
    "#### ~ * *",
    "#### * * *",
    "* " * 11 + "*",
    "(###)",
    "(####)",
    "#####",
    "########",
    "##########",
    "#,###,###",
    "total $###.##",
    "+##",
    "page ###-###",
    "version #.#.#",
    "* *, Version #.#",
    "^^ ^^-^^ #.#",
    "^^^ * * *",
    "order #########",
    "ISBN ###-#-###-#####-#",
    "the name of the *",
    "the road to *",
    "call ~",
    "miss the *",
    "card ~",
    "@~",
    "~.~",
    "~-~",
    "www.~.com",
    "https://~.org/~/####",
    '~ = "' + "%" * 40 + '"',
    "^^^^#^^^##^^^^^#^^^^",
)
FILLER_WORDS = "a the of and to we it was from with about report please message later today their office école".split()
ENDINGS = ("",) * 12 + (",", ",", ".", ".", ":", "!!", "***", "###", " |")


def generate_synthetic_examples(
    spark: SparkSession, n_lines: int = 3000, seed: int = 42
) -> DataFrame:
    """Generate (text, spans) rows, with spans as (kind, start, end) in code points."""
    rng = random.Random(seed)
    return create_local_dataframe(
        spark, (_generate_line(rng) for _ in range(n_lines)), EXAMPLE_SCHEMA
    )


def _generate_line(rng: random.Random) -> tuple[str, list[dict]]:
    apply_case = rng.choice([str, str, str, str, str.upper])
    parts = [
        apply_case(rng.choice([str, str, str.title])(rng.choice(FILLER_WORDS)))
        for _ in range(rng.randint(1, 12))
    ]
    for templates in rng.sample(
        [PII_TEMPLATES, NON_PII_TEMPLATES], rng.choice([0, 1, 2, 2, 2])
    ):
        parts.insert(
            rng.randint(0, len(parts)), _fill_template(rng.choice(templates), rng)
        )
    annotated = " ".join(part + rng.choice(ENDINGS) for part in parts)

    match = re.search(r"<(\w+)\|(.*?)>", annotated)
    if not match:
        return annotated, []
    text = annotated[: match.start()] + match[2] + annotated[match.end() :]
    return text, [
        {"kind": match[1], "start": match.start(), "end": match.start() + len(match[2])}
    ]


def _fill_template(template: str, rng: random.Random) -> str:
    words = FILLER_WORDS[1:]
    choices = {
        "#": string.digits,
        "%": string.hexdigits[:16],
        "^": string.ascii_uppercase,
        "~": words,
        "*": [word.title() for word in words],
    }
    return "".join(rng.choice(choices.get(symbol, symbol)) for symbol in template)
