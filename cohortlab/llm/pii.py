"""Detect and redact PII with validated regex patterns and a conditional random field.

Patterns match well-formed e-mail and IP addresses, card numbers and international phone numbers. The tagger
labels every word of every text and adds what patterns cannot express: names after a title, street addresses,
national IDs, obfuscated e-mail addresses and mistyped card numbers. It is trained on a small labelled table and
applied in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import lengths_to_offsets, find_runs, rebatch_by_bytes
from cohortlab.llm.crf import Crf
from cohortlab.llm.expressions import redact_spans
from cohortlab.llm.tables import select_texts
from cohortlab.llm.word_shapes import (
    TRAILING_PUNCTUATION,
    LEADING_PUNCTUATION,
    FeaturizedTexts,
)

MAX_EXAMPLES = 5_000
MAX_EXAMPLE_CHARACTERS = 5_000_000
OUTSIDE_TAG = 0

Span = tuple[str, int, int]
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_checksum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0


# Regex and validator for each PII kind. The first two regexes also consume incomplete addresses, which their
# validators then reject; retrying the match from each character would take quadratic time.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)?"),
        lambda found: "@" in found,
    ),
    "ip": (re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[\x20-]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then start."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


@dataclass(frozen=True)
class PiiTagger:
    kinds: tuple[str, ...]  # tag i + 1 marks the words of kinds[i]
    crf: Crf

    @classmethod
    def train(cls, examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> PiiTagger:
        """Train on at most ``max_examples`` rows (text, spans of kind, start and end), sampled by hash.

        A word is labelled with the kind of a span it overlaps. Null texts and incomplete spans are ignored, and
        a tagger trained on no examples finds no spans. Raises ``ValueError`` if the sampled texts total more
        than ``MAX_EXAMPLE_CHARACTERS``.
        """
        valid = examples.select("text", "spans").dropna(subset="text")
        sample = valid.orderBy(F.xxhash64("text", "spans")).limit(max_examples)
        if (
            sample.agg(F.sum(F.length("text"))).first()[0] or 0
        ) > MAX_EXAMPLE_CHARACTERS:
            raise ValueError(
                f"The examples hold over {MAX_EXAMPLE_CHARACTERS:,} characters; use fewer of them."
            )
        table = sample.toArrow()
        texts = table["text"].to_pylist()
        labelled_spans = [
            [
                (span["kind"], span["start"], span["end"])
                for span in spans or ()
                if span and None not in span.values()
            ]
            for spans in table["spans"].to_pylist()
        ]
        kinds = tuple(
            sorted({kind for spans in labelled_spans for kind, _, _ in spans})
        )

        words = FeaturizedTexts.of(pa.array(texts, pa.string()))
        tags = np.full(len(words.rows), OUTSIDE_TAG)
        row_offsets = lengths_to_offsets(np.bincount(words.rows, minlength=len(texts)))
        for row, (text, spans) in enumerate(zip(texts, labelled_spans, strict=True)):
            row_slice = slice(row_offsets[row], row_offsets[row + 1])
            for kind, start, end in spans:
                start_byte = len(text[:start].encode())
                end_byte = len(text[:end].encode())
                tags[row_slice][
                    (words.starts[row_slice] < end_byte)
                    & (words.ends[row_slice] > start_byte)
                ] = (kinds.index(kind) + 1)
        return cls(kinds, Crf.train(words.chains, tags, len(kinds) + 1))

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans: runs of words with the same tag in a line, stripped of surrounding punctuation."""
        words = FeaturizedTexts.of(texts)
        tags = self.crf.decode(words.chains)
        run_starts, run_lengths = find_runs(tags, words.lines)
        is_span = tags[run_starts] != OUTSIDE_TAG
        pii_runs = zip(
            run_starts[is_span], (run_starts + run_lengths - 1)[is_span], strict=True
        )

        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, row_runs in groupby(pii_runs, key=lambda run: words.rows[run[0]]):
            encoded = texts[row].as_py().encode()
            byte_offset = 0
            char_offset = 0
            for first, last in row_runs:
                start = char_offset + len(
                    encoded[byte_offset : words.starts[first]].decode()
                )
                span_text = encoded[words.starts[first] : words.ends[last]].decode()
                byte_offset = words.ends[last]
                char_offset = start + len(span_text)
                start, end = char_offset - len(
                    span_text.lstrip(LEADING_PUNCTUATION)
                ), start + len(span_text.rstrip(TRAILING_PUNCTUATION))
                if start < end:
                    spans[row].append((self.kinds[tags[first] - 1], start, end))
        return spans


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Detect and redact PII in each row of ``docs`` (doc_id, text).

    Returns doc_id, pattern_spans, tagged_spans, and text with each span replaced by ``[KIND]``. Spans are
    (kind, start, end) in code points, end exclusive, ordered by kind and then start. Pattern spans take
    precedence: tagger spans that overlap one are dropped. A null text is treated as empty and has no spans.
    Duplicate rows and rows with a null id are each reported. Empty input gives an empty result.
    Texts are never truncated; other columns are ignored.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            candidate_texts = pc.if_else(
                pc.match_substring_regex(batch["text"], "[0-9@]"), batch["text"], ""
            )
            regex_spans = [
                pattern_spans(text) if text else []
                for text in candidate_texts.to_pylist()
            ]
            tagged_spans = list(
                map(_drop_overlapping_spans, tagger.tag(batch["text"]), regex_spans)
            )
            batch = batch.append_column(
                "pattern_spans", pa.array(regex_spans, SPANS_ARROW_TYPE)
            )
            yield batch.append_column(
                "tagged_spans", pa.array(tagged_spans, SPANS_ARROW_TYPE)
            )

    schema = f"doc_id bigint, text string, pattern_spans {SPANS_TYPE}, tagged_spans {SPANS_TYPE}"
    findings = select_texts(docs).mapInArrow(scan_batches, schema)
    return findings.withColumn(
        "text", redact_spans(F.col("text"), F.concat("pattern_spans", "tagged_spans"))
    )


def _drop_overlapping_spans(tagged: list[Span], exact: list[Span]) -> list[Span]:
    covered_positions = {
        position for _, start, end in exact for position in range(start, end)
    }
    return sorted(
        span for span in tagged if covered_positions.isdisjoint(range(span[1], span[2]))
    )
