"""Test subword IDs against the reference tokenizer and sequence packing with an exact round trip."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewise.llm import queries, subwords
from lanewise.llm.packing import assemble_sequences, pack_documents, place_pieces
from lanewise.llm.packing_plan import best_fit, plan_packing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "\x1c",
    "a",
    "B",
    "7",
    "é",
    "語",
    ".",
    ",",
    "!",
    "'",
    "'s",
]
RARER_FRAGMENTS = ["<|endoftext|>", "×", "%", "|", "_", "ll"]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return subwords.Encoder(tokenizer.to_str())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *RARER_FRAGMENTS]), max_size=25).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    token_ids = encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert token_ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pre_tokenization_does_not_split_letter_runs(encoder, tokenizer):
    text = f" {subwords._LETTERS}"
    assert len(tokenizer.pre_tokenizer.pre_tokenize_str(text)) == 1
    assert (
        encoder.encode(pa.array([text])).values.tolist() == tokenizer.encode(text).ids
    )


def test_word_cache_eviction_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED_WORDS", 20)
    text = generate_random_text(random.Random(0), 300)
    for _ in range(2):
        assert (
            encoder.encode(pa.array([text])).values.tolist()
            == tokenizer.encode(text).ids
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(
        os.environ[subwords.TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json"
    ).read_text(encoding="utf-8")
    text = "Hello,  World!\nIt's 12.5 o'clock."
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert (
        subwords.Encoder(tokenizer_json).encode(pa.array([text])).values.tolist()
        == expected
    )


@settings(max_examples=60, deadline=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 10**10) | st.integers(1, 5)),
    st.integers(1, 30),
)
def test_plan_places_each_piece_once_within_capacity(counts, num_groups):
    placed_counts = Counter()
    for batch in plan_packing(counts, 64, num_groups, 1 / 4):
        assert batch.sequences > 0 and 0 < batch.used <= 64
        for length, num_pieces in batch.contents:
            placed_counts[length] += num_pieces * batch.sequences
    assert placed_counts == counts


def test_configuration_packing_outperforms_best_fit_on_its_known_worst_case():
    counts = {510: 6000, 270: 6000, 260: 6000, 230: 12_000}
    assert sum(batch.sequences for batch in best_fit([], counts, 1000)) == 11_000
    assert (
        sum(batch.sequences for batch in plan_packing(counts, 1000, 10, 1 / 5)) == 9000
    )


def test_large_plan_is_within_half_a_percent_of_lower_bound():
    counts = {length: round(1e9 * math.exp(-length / 900)) for length in range(1, 2049)}
    lower_bound = sum(length * count for length, count in counts.items()) / 2048
    assert (
        sum(batch.sequences for batch in plan_packing(counts, 2048, 256, 1 / 4))
        < 1.005 * lower_bound
    )


def test_packing_round_trips_every_document(spark, tokenizer):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_random_text(rng, 3000),
    ]
    rows = list(
        enumerate(
            texts + [generate_random_text(rng, rng.randint(1, 30)) for _ in range(200)]
        )
    )
    rows += [rows[20], rows[20], (None, "no id")]
    packed_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), capacity=64
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        expected += [
            (doc_id, piece, max(end - 64, 0), *token_ids[max(end - 64, 0) : end])
            for piece, end in enumerate(ends)
        ]
    assert Counter(actual) == Counter(expected)
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) <= 64
    )
    assert len(sequences) <= 1.02 * sum(map(len, sequences.values())) / 64 + 1


def test_out_of_range_piece_lengths_raise_error(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(spark.range(10).toDF("length"), capacity=8)


def test_packed_pieces_query_on_sample_data(spark, small, tokenizer):
    token_ids = {
        row.doc_id: [*tokenizer.encode(row.text).ids, 0]
        for row in queries.read_table(spark, small).collect()
    }
    sequence_lengths = defaultdict(int)
    for row in sorted(
        queries.packed_pieces(spark, small).collect(), key=lambda row: row.offset
    ):
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start :][: row.length], "<u4")
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sum(sequence_lengths.values()) == sum(map(len, token_ids.values()))
        and max(sequence_lengths.values()) <= 2048
    )
    assert len(sequence_lengths) <= 1.02 * sum(sequence_lengths.values()) / 2048 + 1
