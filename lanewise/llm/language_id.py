"""Document- and span-level language identification using scripts, character n-grams and Viterbi decoding."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import GOLDEN_GAMMA, RaggedArray, list_column
from lanewise.llm.rows import unwrap_with_results, wrap_row
from lanewise.llm.scripts import SCRIPT_COUNT, find_letter_runs
from lanewise.llm.tasks import (
    BATCH_BYTES,
    Batches,
    preaggregate_counts,
    map_batches,
    split_batches,
    make_text_udf,
)
from lanewise.llm.viterbi import find_best_path

UNDETERMINED = "und"
MAX_LANGUAGES = 512
LONGEST_NGRAM, FEATURE_BITS = 4, 17
# A language is a candidate for any script that accounts for at least this fraction of its letters.
MIN_SCRIPT_SHARE = 0.02
# Smoothing weight of the all-language background distribution in each language's n-gram probabilities.
BACKGROUND_WEIGHT = 0.02
# Maximum penalty, in nats, that a single word can apply to a language that uses its script.
MAX_WORD_EVIDENCE = 8.0

_FEATURES = 1 << FEATURE_BITS
_STEPS_PER_NAT = 16
_EXCLUDED_SCORE = -(1 << 20)
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log probabilities indexed by (feature, language), with a candidate mask indexed by (script, language)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    candidates: np.ndarray

    def word_scores(self, words: RaggedArray, scripts: np.ndarray) -> np.ndarray:
        """Score each (word, language) pair relative to the word's best candidate, or 0 if it has no candidates."""
        features = _extract_ngram_features(words)
        is_known_script = self.candidates.any(axis=1)[scripts, None]
        is_allowed = self.candidates[scripts] | ~is_known_script
        letter_scores = sum(
            self.log_probabilities.take(feature_ids, axis=0)
            for feature_ids in features.values.T
        )
        scores = np.where(
            is_allowed,
            RaggedArray(letter_scores, features.bounds).sums()
            * is_known_script
            / LONGEST_NGRAM,
            -np.inf,
        )
        relative_scores = np.maximum(
            scores - scores.max(axis=1, keepdims=True), -MAX_WORD_EVIDENCE
        )
        return np.where(
            is_allowed, np.rint(relative_scores * _STEPS_PER_NAT), _EXCLUDED_SCORE
        ).astype(np.int32)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from script and n-gram counts, skipping rows with a missing ``text`` or ``lang``.

    The model has a fixed size per language. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).where("lang IS NOT NULL")
    labels = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    partial_counts = map_batches(
        labelled,
        lambda batches: preaggregate_counts(_count_features(labels, batches), ["cell"]),
        "cell long, count long",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(labels), _FEATURES + SCRIPT_COUNT), np.float32)
    counts.ravel()[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    observed_indices = np.flatnonzero(counts.any(axis=1))
    ngram_freqs, script_freqs = (
        part.T / part.sum(axis=1)
        for part in np.split(counts[observed_indices], [_FEATURES], axis=1)
    )
    background = (
        ngram_freqs.sum(axis=1, keepdims=True) / max(len(observed_indices), 1)
        + 1 / _FEATURES**2
    )
    return LanguageModel(
        tuple(labels[index] for index in observed_indices),
        np.ascontiguousarray(
            np.log(
                (1 - BACKGROUND_WEIGHT) * ngram_freqs + BACKGROUND_WEIGHT * background
            )
        ),
        script_freqs >= MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 16.0
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the ``spans`` of each language in ``text``.

    A word is a run of letters in one script, and its candidates are the languages that use that script.
    Words with no candidates count toward no language. Viterbi decoding applies a penalty of
    ``switch_penalty`` nats per language change. Span ``start`` and ``end`` (exclusive) are code point offsets.
    ``lang_pred`` is the language with the most letters, with ties broken alphabetically. Its score is its
    fraction of all letters times its posterior probability given the words in its spans.

    Null texts and texts without letters get ``und`` with score 0 and no spans, as do all texts if the
    model has no languages. Rows are processed independently, regardless of id. Result columns replace
    existing columns of the same name and all others pass through. Empty input returns no rows.
    """
    spark = docs.sparkSession
    predict = partial(
        _predict_languages,
        spark.sparkContext.broadcast(model),
        round(switch_penalty * _STEPS_PER_NAT),
    )
    predict_udf = make_text_udf(
        spark, predict, _RESULT_SCHEMA, 8 * BATCH_BYTES // max(len(model.languages), 8)
    )
    return unwrap_with_results(
        wrap_row(docs), predict_udf(F.col("row.text").cast("string"))
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the original rows for which ``identify_languages`` detects a language scoring at least ``min_score``."""
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("original")), model
    )
    return predictions.where(
        (F.size("spans") > 0) & (F.col("score") >= min_score)
    ).select("original.*")


def _extract_ngram_features(words: RaggedArray) -> RaggedArray:
    """Hash the n-grams ending at each letter and end-of-word marker, without crossing word boundaries."""
    letters = words.ended_by(ord(" "))
    code_points = letters.values.astype(np.uint64)
    features = np.empty((LONGEST_NGRAM, len(code_points)), np.int64)
    prefix_hashes = np.zeros_like(code_points)
    for prefix_length in range(LONGEST_NGRAM):
        hashes = (prefix_hashes + code_points) * GOLDEN_GAMMA
        features[prefix_length] = hashes >> (64 - FEATURE_BITS)
        prefix_hashes[1:] = hashes[:-1]
        prefix_hashes[letters.bounds[:-1]] = GOLDEN_GAMMA
    return RaggedArray(features.T, letters.bounds)


def _count_features(labels: list[str], batches: Batches) -> Batches:
    for batch in batches:
        for label in batch["lang"].unique():
            for texts in split_batches(
                [batch.filter(pc.equal(batch["lang"], label))], "text"
            ):
                runs = find_letter_runs(texts["text"])
                word_counts, features = np.bincount(
                    runs.codes.values
                ), _extract_ngram_features(runs.distinct)
                weights = np.repeat(word_counts.astype(np.float64), features.sizes)
                ngram_counts = sum(
                    np.bincount(feature_ids, weights, _FEATURES)
                    for feature_ids in features.values.T
                )
                counts = np.append(
                    ngram_counts,
                    np.bincount(
                        runs.scripts, word_counts * runs.distinct.sizes, SCRIPT_COUNT
                    ),
                )
                cells = np.flatnonzero(counts)
                label_offset = labels.index(label.as_py()) * len(counts)
                yield pa.record_batch(
                    {
                        "cell": label_offset + cells,
                        "count": counts[cells].astype(np.int64),
                    }
                )


def _predict_languages(
    shared_model: Broadcast, penalty: int, texts: pa.Array
) -> pa.RecordBatch:
    model: LanguageModel = shared_model.value
    labels = pa.array([*model.languages, UNDETERMINED])
    runs = find_letter_runs(
        texts if model.languages else pa.nulls(len(texts), pa.string())
    )
    words = runs.codes
    predicted = np.full(len(texts), len(model.languages))
    confidence = np.zeros(len(texts))
    span_bounds = np.zeros(1, np.int64)
    span_languages = np.zeros(0, np.int64)
    if len(words.values):
        scores = RaggedArray(
            model.word_scores(runs.distinct, runs.scripts).take(words.values, axis=0),
            words.bounds,
        )
        span_bounds, span_languages = find_best_path(scores, penalty)
        span_rows = np.searchsorted(words.bounds, span_bounds[:-1], "right") - 1
        letter_counts = np.zeros((len(texts), len(model.languages)))
        known_script_lengths = (
            runs.distinct.sizes * model.candidates.any(axis=1)[runs.scripts]
        )[words.values]
        np.add.at(
            letter_counts,
            (span_rows, span_languages),
            RaggedArray(known_script_lengths, span_bounds).sums(),
        )
        nonempty_rows = np.flatnonzero(words.sizes)
        predicted[nonempty_rows] = letter_counts[nonempty_rows].argmax(axis=1)
        is_predicted = span_languages == predicted[span_rows]
        log_likelihoods = np.zeros_like(letter_counts)
        np.add.at(
            log_likelihoods,
            span_rows[is_predicted],
            np.add.reduceat(scores.values, span_bounds[:-1], dtype=np.int64)[
                is_predicted
            ],
        )
        odds = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
            / _STEPS_PER_NAT
        )
        normalizers = RaggedArray(
            runs.ends - runs.starts, words.bounds
        ).sums() * odds.sum(axis=1)
        confidence[nonempty_rows] = (letter_counts * odds)[
            nonempty_rows, predicted[nonempty_rows]
        ] / normalizers[nonempty_rows]
    fields = [
        runs.starts[span_bounds[:-1]],
        runs.ends[span_bounds[1:] - 1],
        labels.take(span_languages),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    spans = list_column(spans, np.searchsorted(span_bounds, words.bounds))
    return pa.record_batch(
        {"lang_pred": labels.take(predicted), "score": confidence, "spans": spans}
    )
