import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    generate_text,
    write_documents,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 300), "en", "ab"[i % 2]) for i in range(40)] + [
        (40, generate_text(40, 20_000), None, None)
    ]
    # The password is fake test data.
    clean_rows[1] = (1, generate_text(1, 300) + " password=madeup123", "en", "b")
    low_quality_rows = [
        (100 + i, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_text(9, 300).replace(" ", " | ")]
        )
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[2][1].title()),
        (201, clean_rows[40][1] + " more"),
    ]
    source_df = documents(
        spark, clean_rows + low_quality_rows + duplicate_rows
    ).withColumn("n_chars", F.length("text").cast("bigint"))

    stage_dfs = [source_df]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], "").write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(preserves_extra_columns(df, source_df) for df in stage_dfs[:-1])
    _, filtered, deduplicated, redacted, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    assert sorted(row.doc_id for row in filtered) == sorted(
        row[0] for row in clean_rows + duplicate_rows
    )
    assert sorted(row.doc_id for row in deduplicated) == list(range(41))
    expected = {row[0]: row[1] for row in clean_rows} | {
        1: generate_text(1, 300) + " [ASSIGN]"
    }
    assert {row.doc_id: row.text for row in redacted} == expected
    assert all(row.n_chars == len(row.text) for row in redacted)
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(row.text.split())
    assert (word_counts["a"], word_counts["b"]) == pytest.approx(
        (32_001 / 6, 32_001 / 3), abs=301
    )
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )

    exported = corpus_pipeline.export_sequences(spark, str(tmp_path)).collect()
    token_ids = {row.sequence_id: np.array(row.ids, "<u4") for row in exported}
    assert sum(map(len, token_ids.values())) == sum(row.length for row in packed)
    assert all(
        zlib.crc32(token_ids[row.sequence_id][row.offset :][: row.length])
        == row.ids_crc32
        for row in packed
    )


def test_fully_filtered_corpus_returns_no_sequences(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, enumerate(EDGE_CASE_TEXTS))
    )
    assert result_df.isEmpty() and "sequence_id" in result_df.columns
