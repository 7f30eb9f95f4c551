"""Licence detection by looking up digests of canonical text.

The canonical form ignores case, punctuation, layout, list numbering, copyright lines, equivalent spellings and
the holder's name, in the spirit of the SPDX matching guidelines. A digest always covers a complete segment: a
whole document, or a line or a few consecutive paragraphs, which is how notices and file headers appear.
Prose that merely mentions a licence, or a licence with a modified clause, therefore does not match. Texts are
hashed in the task that reads them and are never shuffled.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.arrays import rebatch_by_bytes
from cohortlab.llm.joins import broadcast_if_small, content_key
from cohortlab.llm.license_texts import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    generate_catalogue_rows,
)
from cohortlab.llm.tables import checkpoint_to_parquet, select_texts
from cohortlab.runtime.bounded import create_local_dataframe

# Equivalent words in licences and notices. Words mapped to an empty string are optional and get dropped.
CANONICAL_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "sharealike": "share alike",
    "sublicence": "sub license",
    "sublicense": "sub license",
    "whilst": "while",
    "the": "",
    "v": "",
    "version": "",
}

# Maximum number of paragraphs in a licence embedded in a longer text. Whole-document matches have no limit.
MAX_EMBEDDED_PARAGRAPHS = 6

# Clauses that contain the licensor's name, mapped to their canonical forms.
_NAME_PATTERN = r"(?:\w+ ){1,12}?"
_NAMED_CLAUSES = {
    re.compile(
        f"neither names? of {_NAME_PATTERN}nor names? of {_NAME_PATTERN}may be used to endorse"
    ): "no name may endorse",
    re.compile(
        f"names? of {_NAME_PATTERN}may not be used to endorse"
    ): "no name may endorse",
    re.compile(
        f"software is provided by {_NAME_PATTERN}as is"
    ): "software is provided as is",
    re.compile(
        f"as is and {_NAME_PATTERN}disclaims? all warranties"
    ): "as is and holder disclaims all warranties",
    re.compile(
        f"in no event shall {_NAME_PATTERN}be liable"
    ): "in no event shall holder be liable",
}

_WORD = re.compile(r"[^\W_]+")
_COPYRIGHT_LINE = re.compile(
    r"\W{0,20}?(?:copyright\W{0,3}(?:\(c\)|©|\d{4})|\(c\)\W{0,3}\d{4}|©)"
)
_UNDATED_COPYRIGHT_LINE = re.compile(
    r"\W{0,20}copyright +(?!holder|owner|notice|licen|law|and\b)\w.{0,120}$"
)
_LIST_NUMBER = re.compile(r"\W{0,20}(?:\d{1,2}|[a-z])[.)]\s+(?=\w)")
_RIGHTS_RESERVED_TEXT = "all rights reserved"


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Load the default licence catalogue (license, category, text)."""
    return create_local_dataframe(
        spark, generate_catalogue_rows(), "license string, category string, text string"
    )


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return doc_id, licenses (sorted), category and is_license_text for each document (doc_id, text).

    ``known_licenses`` has columns license, category and text. The output ``category`` is the most restrictive
    one found, or null. ``is_license_text`` is true if the whole document matches a catalogue entry.
    "All rights reserved" is reported only if no licence is found. Null and empty texts match nothing. A text
    shared by several licences matches all of them. Duplicate rows are reported once, even if their id is null.
    Empty input produces empty output. Texts are never truncated, and other columns are ignored.
    """
    known_licenses = (
        load_builtin_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    entries = _with_digests(
        known_licenses.select("license", "category", "text").dropna(
            subset=["license", "text"]
        )
    )
    catalogue = entries.filter(F.isnotnull("whole")).select(
        "license", "category", F.col("whole").alias("digest")
    )
    catalogue = broadcast_if_small(
        checkpoint_to_parquet(catalogue.distinct(), "license-digests")
    )

    doc_digests = _with_digests(
        select_texts(docs).withColumn("content_key", content_key(F.col("text")))
    )
    joined = doc_digests.withColumn("digest", F.explode_outer("digests")).join(
        catalogue, "digest", "left"
    )
    hit = F.when(
        F.isnotnull("license"),
        F.struct(_rank_restrictiveness(F.col("category")), "category", "license"),
    )
    is_full_match = F.isnotnull("license") & F.col("digest").eqNullSafe(F.col("whole"))
    doc_hits = joined.groupBy("doc_id", "content_key").agg(
        F.collect_set(hit).alias("hits"), F.max(is_full_match).alias("is_license_text")
    )
    license_hits = F.filter("hits", lambda x: x.license != ALL_RIGHTS_RESERVED)
    hits = F.when(F.size(license_hits) > 0, license_hits).otherwise(F.col("hits"))
    licenses = F.sort_array(F.array_distinct(hits.license)).alias("licenses")
    return doc_hits.select(
        "doc_id",
        licenses,
        F.array_max(hits).category.alias("category"),
        "is_license_text",
    )


def canonicalize_lines(text: str) -> list[str]:
    """Return the canonical form of each line. Copyright lines are blanked, except for "all rights reserved".

    A copyright line with no year or symbol is only recognised at the start of a paragraph, because a wrapped
    clause may also begin a line with "copyright".
    """
    lines = []
    for line in (
        unicodedata.normalize("NFKC", text).lower().replace(" & ", " and ").splitlines()
    ):
        if _COPYRIGHT_LINE.match(line) or (
            not any(lines[-1:]) and _UNDATED_COPYRIGHT_LINE.match(line)
        ):
            lines.append(_RIGHTS_RESERVED_TEXT if _RIGHTS_RESERVED_TEXT in line else "")
            continue
        list_marker = _LIST_NUMBER.match(line)
        words = _WORD.findall(line, list_marker.end() if list_marker else 0)
        lines.append(" ".join(filter(None, map(CANONICAL_SPELLINGS.get, words, words))))
    return lines


def _rank_restrictiveness(category: Column) -> Column:
    """Rank a category by restrictiveness. Unknown categories rank as the most restrictive."""
    rank = F.nullifzero(F.array_position(F.lit(list(CATEGORIES)), category))
    return F.coalesce(rank, F.lit(len(CATEGORIES) + 1)).alias("strictness")


def _compute_digest(canonical: str) -> bytes | None:
    return (
        hashlib.blake2b(canonical.encode(), digest_size=16).digest()
        if canonical
        else None
    )


def _normalise_named_clauses(canonical: str) -> str:
    for pattern, replacement in _NAMED_CLAUSES.items():
        canonical = pattern.sub(replacement, canonical)
    return canonical


def _compute_text_digests(text: str) -> tuple[bytes | None, list[bytes]]:
    """Return the full-text digest and the distinct digests of the full text, its paragraph spans and its lines."""
    lines = canonicalize_lines(text)
    body_lines = (line if line != _RIGHTS_RESERVED_TEXT else "" for line in lines)
    paragraphs = [
        _normalise_named_clauses(" ".join(group))
        for has_text, group in groupby(body_lines, key=bool)
        if has_text
    ]
    full_text = _normalise_named_clauses(" ".join(paragraphs)) or max(lines, default="")
    paragraph_spans = (
        span
        for start in range(len(paragraphs))
        for span in accumulate(
            paragraphs[start : start + MAX_EMBEDDED_PARAGRAPHS], "{} {}".format
        )
    )
    segments = chain([full_text], paragraph_spans, map(_normalise_named_clauses, lines))
    return _compute_digest(full_text), list(
        {_compute_digest(segment) for segment in segments if segment}
    )


def _with_digests(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its full-text digest (``whole``) and its segment digests (``digests``)."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            full_digests, segment_digests = zip(
                *map(_compute_text_digests, batch["text"].to_pylist()), strict=True
            )
            output_batch = batch.drop_columns("text").append_column(
                "whole", pa.array(full_digests, pa.binary())
            )
            yield output_batch.append_column(
                "digests", pa.array(segment_digests, pa.list_(pa.binary()))
            )

    return df.mapInArrow(
        hash_batches,
        f"{df.drop('text').schema.toDDL()}, whole binary, digests array<binary>",
    )
