"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "é😀   \x00 İß x",
    "\n\na\n\na\n",
    "z" * 3000,
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key row content_key spans names kept group limits n_words size copy count fingerprint component_id score "
    "label offset start length piece shard target taken digest anchor _salt a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su tar vin ol e brü sha qui do ren pa".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) rows with optional trailing lang and source values."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=True)) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with those the operators use."""
    df = spark.createDataFrame(make_document_table(rows)).repartition(num_partitions)
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_documents(data_dir: Path, rows: Iterable[Sequence]) -> str:
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    return str(data_dir)


def load_sample_rows(data_dir: str) -> list[tuple]:
    """Load the sample's (doc_id, text, lang, source) rows and append edge cases with null lang and source."""
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENT_SCHEMA.names
    )
    edge_case_rows = [
        (10**12 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [*zip(*table.to_pydict().values(), strict=True), *edge_case_rows]


def run_sql(sql: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return pa.table(connection.sql(sql))


def preserves_extra_columns(result_df: DataFrame, source_df: DataFrame) -> bool:
    values = {
        row[name] for row in result_df.take(3) for name in CONFLICTING_COLUMN_NAMES
    }
    return result_df.columns == source_df.columns and values == {"mine"}
