"""Test that streaming results match batch results across micro-batches, restarts and a crash before a commit."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pytest

from cohortlab.queries import streams, streams_sql
from cohortlab.schema import FeatureRoles
from cohortlab.sources.tables import TABLE_SCHEMAS
from cohortlab.streaming import daily, feeds, intake
from tests.support import (
    assert_same_table,
    read_rows,
    run_sql,
    collect_sorted_rows,
    write_rows,
)

STREAM_SOURCE_TABLES = {
    "stream_ingest_survey_files": "survey_lines",
    "stream_latest_records": "arrivals",
    "stream_score_arrivals": "arrivals",
    "stream_daily_column_profile": "arrivals",
    "stream_daily_model_metrics": "score_log",
    "stream_segment_sizes": "arrivals",
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_restarts_do_not_lose_or_duplicate_records(spark, awkward_dir, tmp_path, name):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    source_table = STREAM_SOURCE_TABLES[name]
    for table in TABLE_SCHEMAS.keys() - {source_table}:
        write_rows(data_dir / f"{table}.parquet", table, read_rows(awkward_dir, table))
    rows = read_rows(awkward_dir, source_table)
    random.Random(8).shuffle(rows)
    query = getattr(streams, name)

    write_rows(
        data_dir / f"{source_table}.parquet" / "first.parquet", source_table, rows[::2]
    )
    query(spark, str(data_dir), str(output_dir))
    delete_last_commit(output_dir)
    write_rows(
        data_dir / f"{source_table}.parquet" / "second.parquet",
        source_table,
        rows[1::2],
    )
    query(spark, str(data_dir), str(output_dir))
    delete_last_commit(output_dir)

    expected = run_sql(getattr(streams_sql, name.upper()), awkward_dir)
    assert_same_table(query(spark, str(data_dir), str(output_dir)), expected)


def test_micro_batches_rewrite_only_affected_partitions_and_compact_aggregates(
    spark, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    template = read_rows(awkward_dir, "arrivals")[0]

    def write_and_process_arrivals(*arrivals: tuple[int, int]) -> None:
        for age, day in arrivals:
            row = template | {
                "arrival_id": age,
                "age": age,
                "received_at": datetime(2025, 3, day),
            }
            write_rows(landing_dir / f"{age}.parquet", "arrivals", [row])
        stream_df = feeds.read_parquet_stream(
            spark, str(landing_dir), TABLE_SCHEMAS["arrivals"], files_per_batch=1
        )
        daily.start_column_profile(
            stream_df, str(output_dir), FeatureRoles(("age",), ("sex",))
        ).awaitTermination()

    write_and_process_arrivals((30, 1))
    first_day_files = set(output_dir.glob("*/day=2025-03-01/**/*.parquet"))
    write_and_process_arrivals((10, 2), (20, 2), (60, 2), (70, 2))
    assert (
        len(first_day_files) == 2
        and set(output_dir.glob("*/day=2025-03-01/**/*.parquet")) == first_day_files
    )
    assert len(list(output_dir.glob("tallies/day=2025-03-02/*/*.parquet"))) == 2
    age_profile_df = daily.COLUMN_PROFILE.read(spark, str(output_dir)).filter(
        "column_name = 'age'"
    )
    assert collect_sorted_rows(age_profile_df.select("records", "mean", "std")) == [
        (1, 30, 0),
        (4, 40, pytest.approx(650**0.5)),
    ]


def test_arrivals_with_null_person_id_are_quarantined_once(
    spark, awkward_dir, tmp_path
):
    streams.stream_latest_records(spark, awkward_dir, str(tmp_path))
    expected = {
        row["arrival_id"]
        for row in read_rows(awkward_dir, "arrivals")
        if row["person_id"] is None
    }
    unidentified_rows = spark.read.parquet(str(tmp_path / "unidentified")).collect()
    assert sorted(row.arrival_id for row in unidentified_rows) == sorted(expected)


def test_running_stream_ingests_new_text_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()

    def write_landing_file(name: str, text: str) -> None:
        (tmp_path / name).write_text(text)
        (tmp_path / name).rename(landing_dir / name)

    # Synthetic lines: one with too few fields, one blank and one with an unclosed quote.
    write_landing_file("a.data", '30, Clerk\n\n31, "Open\n')
    lines_df = feeds.read_text_stream(spark, str(landing_dir), files_per_batch=1)
    query = intake.start_ingest(lines_df, output_dir, interval="1 second")
    try:
        query.processAllAvailable()
        write_landing_file("b.data", "," * 41 + "50000+.\n")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(intake.file_counts(spark, output_dir)) == [
        ("a.data", 3, 1, 1, 1, 0, 0),
        ("b.data", 1, 0, 0, 1, 1, 1),
    ]
    assert spark.read.parquet(f"{output_dir}/records").count() == 2
    assert spark.read.parquet(f"{output_dir}/quarantine").first().reason == "open_quote"


def test_survey_lines_are_ingested_without_caching(
    spark, awkward_dir, tmp_path, monkeypatch
):
    persist_calls = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "persist",
        lambda df, level: persist_calls.append(df.columns),
    )
    counts_df = streams.stream_ingest_survey_files(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        counts_df, run_sql(streams_sql.STREAM_INGEST_SURVEY_FILES, awkward_dir)
    )
    assert persist_calls == []
