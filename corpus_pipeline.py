"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Results are written
to Parquet and read back, so losing an executor never triggers recomputation of earlier stages.

Every stage accepts arbitrary rows and behaves as its operator documents: texts are never truncated, IDs and sources
may be null, and empty input yields empty output. The first four stages pass through extra columns of any name.

Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``, which also writes the sequences' token IDs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import mixing, quality, secret_scan, simhash
from cohortlab.llm.queries import MIX_CONFIG, pack_documents, training_sequences
from cohortlab.llm.tables import read_corpus_table
from cohortlab.runtime.session import build_session
from cohortlab.runtime.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster, linking SimHash fingerprints of four-word shingles within Hamming distance 4.

    The document with the smallest ID is kept, and duplicate rows are kept once. Null and empty texts form one cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents, preserving their IDs, so each source has its target share of words.

    Null and empty texts have no words and are dropped. Duplicate rows count as separate documents.
    """
    return mixing.resample(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences. The ``copy`` column distinguishes copies of a document.

    Null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing stage's placements.

    Each stage writes to a directory named after it, in a new ``output_dir`` (default: under ``spark.checkpoint.dir``).
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def export_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Write a completed run's token ID sequences to a new ``sequences`` subdirectory and return them."""
    docs, placements = (
        spark.read.parquet(f"{output_dir}/{name}") for name, _ in STAGES[-2:]
    )
    training_sequences(docs, placements).write.parquet(f"{output_dir}/sequences")
    return spark.read.parquet(f"{output_dir}/sequences")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the results of the stages")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run(spark, args.data_dir, args.output_dir)
    export_sequences(spark, args.output_dir)


if __name__ == "__main__":
    main()
