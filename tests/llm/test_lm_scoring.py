"""Test the attention model against a token-by-token reference and the baseline against plain token counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanewise.llm import lm_training, queries, word_counts
from lanewise.llm.arrays import RaggedArray
from lanewise.llm.attention import Architecture, AttentionModel, init_weights
from lanewise.llm.lm_scoring import score_documents
from lanewise.llm.subwords import lasting_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    with_conflicting_columns,
    words,
)

TINY_ARCHITECTURE = Architecture(width=4, context=6, stride=4, classes=3)


@pytest.fixture
def network():
    num_weights = len(
        init_weights(TINY_ARCHITECTURE, np.ones(TINY_ARCHITECTURE.symbols), 0)
    )
    return AttentionModel(
        TINY_ARCHITECTURE, 0.6 * np.random.default_rng(0).standard_normal(num_weights)
    )


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def probability(model, context, symbol):
    weights = TINY_ARCHITECTURE.split(model.flat)
    inputs = weights.embedding[context]
    attention_weights = softmax(
        inputs @ (inputs[-1] @ weights.query) + weights.distance[: len(context)][::-1]
    )
    state = np.append(inputs[-1] + attention_weights @ inputs @ weights.value, 1)
    class_idx, member_idx = divmod(symbol, TINY_ARCHITECTURE.classes)
    return (
        softmax(weights.output[-1] @ state)[class_idx]
        * softmax(weights.output[class_idx] @ state)[member_idx]
    )


def test_overlapping_windows_score_each_symbol_once_using_only_left_context(network):
    sizes = np.array([1, 0, 4, 5, 2000])
    overlap = TINY_ARCHITECTURE.context - TINY_ARCHITECTURE.stride
    texts = RaggedArray.of_sizes(
        np.random.default_rng(1).integers(
            0, TINY_ARCHITECTURE.symbols, sizes.sum(), np.uint16
        ),
        sizes,
    )
    expected = []
    for text in texts.to_lists().to_pylist():
        padded = [0] * (overlap + 1) + text
        for pos, symbol in enumerate(text):
            context = padded[pos - pos % TINY_ARCHITECTURE.stride : pos + overlap + 1]
            expected.append(math.log(probability(network, context, symbol)))
    assert network.log_probabilities(texts).values == pytest.approx(expected)


def test_gradient_matches_finite_differences(network):
    windows = np.random.default_rng(2).integers(
        0, TINY_ARCHITECTURE.symbols, (3, TINY_ARCHITECTURE.context + 1), np.uint16
    )
    counts = np.array([6, 2, 5])

    def loss(flat_weights):
        perturbed_model = AttentionModel(TINY_ARCHITECTURE, flat_weights)
        examples = [
            (window[:pos], window[pos])
            for window, n in zip(windows, counts)
            for pos in range(1, n + 1)
        ]
        return -sum(
            math.log(probability(perturbed_model, context, symbol))
            for context, symbol in examples
        )

    deltas = 1e-6 * np.eye(len(network.flat))
    expected = [
        (loss(network.flat + delta) - loss(network.flat - delta)) / 2e-6
        for delta in deltas
    ]
    assert network.gradient(windows, counts) == pytest.approx(expected, abs=1e-5)


def test_vocabulary_probabilities_sum_to_one():
    model = lm_training._init_model(
        np.random.default_rng(3).integers(1, 50, 40).astype(float), TINY_ARCHITECTURE, 0
    )
    assert (
        10 ** model.log10_probabilities(RaggedArray(np.arange(40), np.arange(41)))
    ).sum() == pytest.approx(1, abs=1e-5)


def test_cached_encoder_is_reused_without_changing_token_ids(tokenizer):
    first_encoder = lasting_encoder(tokenizer.to_str())
    for texts in (["one two, three", " café"], ["three two one.", " café, two"]):
        encoder = lasting_encoder(tokenizer.to_str())
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder is first_encoder
            and encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected
        )


def test_baseline_is_exact_with_small_broadcast_and_shard_averaging(spark, monkeypatch):
    monkeypatch.setattr(word_counts, "MAX_COMMON_TOKENS", 60)
    monkeypatch.setattr(lm_training, "SHARD_IDS", 4000)
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        generate_random_text(rng, 5000, "abÉ"),
        *(generate_random_text(rng, rng.randint(1, 40), "abABé") for _ in range(60)),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "ab ab")]
    scored_rows = score_documents(
        with_conflicting_columns(make_documents_df(spark, rows)),
        F.col("doc_id") % 3 == 0,
    ).collect()
    tokens = {
        doc_id: [word.encode().lower() for word in words(text)] + [None]
        for doc_id, text in rows
    }
    counts = Counter(
        token
        for doc_id, _ in rows
        if doc_id is None or doc_id % 3
        for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.1) / smoothed_total) for count in token_counts)
        )
        assert -math.inf < row.score < 0


def test_scores_documents_with_empty_training_set(spark):
    (row,) = score_documents(
        make_documents_df(spark, [(1, "a b")]), F.lit(True)
    ).collect()
    assert row[1:6] == (True, 3, 0, 0, pytest.approx(0))
    assert row.score == pytest.approx(-3 * math.log10(50_258), rel=0.05)


def test_model_outperforms_baseline_on_held_out_documents(spark, medium):
    rows = queries.language_model_scores(spark, medium).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0) for row in rows
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
