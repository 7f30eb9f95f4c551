import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortlab.llm import packing, queries, tokens
from cohortlab.llm.packing import SequenceCapacity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_rows,
    write_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokens.Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def encode_token_ids(encoder, text):
    return [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def lengths_by_sequence(placements):
    sequences = defaultdict(list)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return list(sequences.values())


def test_report_matches_tokenizer_and_packing_is_near_optimal(
    spark, small_dir, tmp_path, encoder
):
    rows = load_sample_rows(small_dir) + [
        (-1, "a " * 4095),
        (-2, "a " * 4096),
        (-3, generate_text(1, 20_000)),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(encode_token_ids(encoder, text), "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk := ids[start : start + 4096]),
                    zlib.crc32(chunk),
                )
            )

    actual = queries.packed_sequences(spark, write_documents(tmp_path, rows)).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    token_counts = list(map(sum, lengths_by_sequence(actual)))
    assert (
        max(token_counts) <= 4096
        and len(token_counts) <= math.ceil(sum(token_counts) / 4096) + 1
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aZé\u0958Σİ1's.,́  \x1c\x00 \n\x0b😀", "<|endoftext|>"])
        ).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    batch = pa.array(texts, pa.string())
    assert [array.tolist() for array in encoder.by_word(batch)] == [
        array.tolist() for array in encoder.by_text(batch)
    ]


def test_token_ids_stay_aligned_when_tokenizer_splits_words(encoder):
    words = generate_text(5, 3000).split()
    words[::400] = [f"İ{word}\u0958a" for word in words[::400]]
    ids, counts = encoder.by_word(pa.array(words))
    assert [[*chunk, 1] for chunk in np.split(ids, np.cumsum(counts)[:-1])] == [
        encode_token_ids(encoder, word) for word in words
    ]


def test_per_word_encoding_supports_vocabulary_without_end_of_word_suffix():
    tokenizer = Tokenizer(
        models.WordPiece({"?": 0, "ka": 1, "##lo": 2, ".": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    ids, counts = tokens.Encoder(tokenizer.to_str()).by_word(
        pa.array(["kalo. ka", "", "mi kalolo"])
    )
    assert (ids.tolist(), counts.tolist()) == ([1, 2, 3, 1, 0, 1, 2, 2], [4, 0, 4])


def test_full_word_cache_does_not_change_token_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    encoder = tokens.Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    for batch in (pa.array([generate_text(seed, 200)]) for seed in range(3)):
        assert encoder.by_word(batch)[0].tolist() == encoder.by_text(batch)[0].tolist()
    assert len(encoder.words) == 50


def test_packing_round_trips_all_rows_within_capacity_limits(
    spark, tokenizer_file, encoder
):
    rows = [(i, generate_text(i, i % 9)) for i in range(150)] + [(7, "again")] * 80
    rows += [(None, text) for text in EDGE_CASE_TEXTS[:7]]
    capacity = SequenceCapacity(tokens=128, documents=9, attention=2000)
    chunks_df, repartitioned_df = (
        tokens.tokenize(documents(spark, rows, num_partitions), tokenizer_file, 128, 1)
        for num_partitions in (1, 3)
    )
    placements_df = packing.pack(chunks_df, capacity, pieces_per_shard=60)
    assert collect_sorted_rows(placements_df) == collect_sorted_rows(
        packing.pack(repartitioned_df, capacity, pieces_per_shard=60)
    )
    for lengths in lengths_by_sequence(placements_df.collect()):
        assert (
            sum(lengths) <= 128
            and len(lengths) <= 9
            and sum(length**2 for length in lengths) <= 2000
        )

    sequences = packing.assemble_sequences(chunks_df, placements_df).collect()
    unpacked = Counter(
        tuple(chunk)
        for row in sequences
        for chunk in np.split(row.ids, row.offsets[1:])
    )
    assert unpacked == Counter(
        tuple(encode_token_ids(encoder, text)) for _, text in rows
    )


def test_weights_determine_which_residual_is_minimised():
    lengths = np.array([80, 30, 30, 10])
    assert packing.pack_best_fit(lengths, SequenceCapacity(100, 3, weights=(1, 0, 0)))[
        0
    ].tolist() == [0, 1, 1, 0]
    assert packing.pack_best_fit(lengths, SequenceCapacity(100, 3, weights=(0, 1, 0)))[
        0
    ].tolist() == [0, 1, 1, 1]
    with pytest.raises(ValueError, match="fits no sequence"):
        packing.pack_best_fit(lengths, SequenceCapacity(100, attention=5000))


def test_empty_input_returns_no_rows(spark):
    assert queries.pack_documents(documents(spark, [])).isEmpty()
