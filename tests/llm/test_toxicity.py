import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlab.llm import queries
from cohortlab.llm.kneser_ney import PAIR, Tokens
from cohortlab.llm.toxicity import ToxicityModel
from cohortlab.runtime.bounded import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_toxic_text(seed, n_words):
    """Generate synthetic text containing made-up insults."""
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for i in rng.sample(range(n_words), 2 + n_words // 50):
        words[i] = rng.choice(["gronk", "Blorf!", "zugwit"])
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_toxic_text(i, 100) if i % 4 == 0 else generate_text(i, 100))
        for i in range(200)
    ]
    rows += [
        (
            1000 + 4 * i,
            "gronk gronk the harmless tulip garden path " + generate_text(0, 200),
        )
        for i in range(60)
    ]
    rows += [(2000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    labels = [(row[0], int(row[0] % 4 == 0)) for row in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (-5, 1),
    ]
    return ToxicityModel.fit(
        documents(spark, rows), create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    scores = collect_sorted_rows(queries.toxicity_scores(spark, medium_dir))
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in scores if is_held_out
    }
    assert set(held_out) == {
        row[0] for row in scores if zlib.crc32(str(row[0]).encode()) % 3 == 1
    }
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in scores
    )
    held_out_labels = [row for row in labels if row["doc_id"] in held_out]
    predictions_by_label = [
        [held_out[row["doc_id"]] for row in held_out_labels if row["toxic"] == label]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) <= 0.02
        and np.mean(predictions_by_label[1]) >= 0.8
    )

    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    assert_same_rows(
        collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path))), scores
    )


def test_scores_reflect_toxicity_regardless_of_text_length(spark, model):
    toxic_texts = [make_toxic_text(900, 20), make_toxic_text(901, 50_000)]
    clean_texts = [
        generate_text(902, 20),
        generate_text(903, 50_000),
        "harmless tulip garden path",
    ]
    rows = (
        [(1, text) for text in toxic_texts * 2]
        + [(0, text) for text in clean_texts]
        + [(None, text) for text in EDGE_CASE_TEXTS]
    )
    scored_rows = model.score(documents(spark, rows)).collect()
    assert len(scored_rows) == len(rows)
    assert all((row.score >= 0.7) == (row.doc_id == 1) for row in scored_rows)
    assert [row.score for row in scored_rows if not row.n_tokens] == [0, 0, 0]


def test_conditional_bigram_probabilities_sum_to_one_per_class(model):
    tokens = Tokens.of(
        pa.array(
            [
                " ".join(
                    make_toxic_text(i, 100) + " " + generate_text(i, 200)
                    for i in range(200)
                )
            ]
        )
    )
    vocabulary = np.unique(tokens.words)
    context = np.full_like(vocabulary, Tokens.of(pa.array(["ka"])).words[0])
    keys, _, _ = Tokens(
        vocabulary, vocabulary, context, np.array([len(vocabulary)])
    ).grams(PAIR)
    bigram_level = model.models.levels[PAIR]
    assert (bigram_level.keys.get_indexer(keys) >= 0).sum() > 5
    uniform_probs = np.full((len(vocabulary), 2), 1 / len(vocabulary))
    assert bigram_level.interpolate(keys, context, uniform_probs).sum(
        axis=0
    ) == pytest.approx([1, 1])


def test_single_class_model_returns_neutral_scores_and_respects_ngram_limit(spark):
    docs_df = documents(spark, [(i, generate_text(i, 100)) for i in range(30)])
    model = ToxicityModel.fit(
        docs_df,
        create_local_dataframe(spark, [(i, 0) for i in range(30)], LABELS_SCHEMA),
        max_grams=100,
    )
    assert 0 < sum(len(level.keys) for level in model.models.levels) <= 100
    assert {row.score for row in model.score(docs_df).collect()} == {0.5}


def test_handles_empty_input_and_training_data(spark):
    model = ToxicityModel.fit(
        documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert model.score(documents(spark, [])).isEmpty()
    assert model.score(documents(spark, [(1, "any words")])).first().score == 0.5
