"""Reports that run the corpus operators with production settings over a directory of tables.

Each report takes ``(spark, data_dir)``, processes its whole table and returns one compact row per document,
piece or neighbour. Call the operators directly for cleaned texts, spans and schedules.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (
    licenses,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    repeats,
    secret_scan,
    simhash,
    tokens,
)
from cohortlab.llm.expressions import format_spans
from cohortlab.llm.pii_examples import generate_synthetic_examples
from cohortlab.llm.tables import read_corpus_table
from cohortlab.llm.toxicity import ToxicityModel

MIX_CONFIG = mixing.MixConfig(weights=(1, 2, 3), share=1.0, max_passes=3)
SEQUENCE_CAPACITY = packing.SequenceCapacity(tokens=4096)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7
QUERY_SAMPLE_INTERVAL = 20


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents pass the quality thresholds learned for their language and source."""
    evaluated = quality.evaluate_quality(_read_documents(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document when passages of 50 bytes or more are kept only in their first document."""
    return repeats.remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return simhash.find_near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = ToxicityModel.fit(docs, labels.filter(~is_held_out)).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document when source weights cycle through 1, 2 and 3."""
    allocations = mixing.plan_mix(_read_documents(spark, data_dir), MIX_CONFIG).taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts and a digest for the three base rules."""
    findings = secret_scan.find_secrets(_read_documents(spark, data_dir))
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _build_span_report(
        findings,
        kinds,
        F.filter("spans", lambda span: span.kind.isin(kinds)),
        F.col("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document declares and the most restrictive category among them."""
    findings = licenses.scan_licenses(_read_documents(spark, data_dir))
    return findings.withColumn("licenses", F.array_join("licenses", ","))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the four patterns."""
    findings = pii.find_pii(
        _read_documents(spark, data_dir),
        pii.PiiTagger.train(generate_synthetic_examples(spark)),
    )
    kinds = list(pii.PATTERNS)

    def add_kind_rank(span: Column) -> Column:
        rank = F.coalesce(
            F.nullifzero(F.array_position(F.lit(kinds), span.kind)),
            F.lit(len(kinds) + 1),
        )
        return F.struct(rank.alias("rank"), span.alias("span"))

    sorted_spans = F.sort_array(
        F.transform(F.concat("pattern_spans", "tagged_spans"), add_kind_rank)
    ).span
    return _build_span_report(findings, kinds, F.col("pattern_spans"), sorted_spans)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document, or of each piece of a long document."""
    return pack_documents(_read_documents(spark, data_dir))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    placements = packing.pack(
        _tokenize_documents(docs, tokenizer_dir), SEQUENCE_CAPACITY
    )
    return placements.select(*packing.PIECE_KEY, "sequence_id", "offset", "copy")


def training_sequences(
    docs: DataFrame, placements: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the training rows (sequence_id, ids, offsets) from ``docs`` and their ``pack_documents`` placements."""
    return packing.assemble_sequences(
        _tokenize_documents(docs, tokenizer_dir), placements
    )


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokens.tokenize(
        docs, path, SEQUENCE_CAPACITY.tokens, END_OF_DOCUMENT_ID, words_stand_alone=True
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _build_span_report(
    findings: DataFrame, kinds: Iterable[str], base_spans: Column, all_spans: Column
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(all_spans).alias("spans"),
    )
