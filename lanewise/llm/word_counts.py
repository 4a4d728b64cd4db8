"""Exact corpus word counts and the smoothed unigram model built from them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import RaggedArray, hash_strings
from lanewise.llm.subwords import WORD_BATCH_BYTES
from lanewise.llm.tasks import (
    Batches,
    preaggregate_counts,
    map_batches,
    split_batches,
    materialize_and_cleanup,
)
from lanewise.llm.words import Words, split_words

SMOOTHING = 0.1
# Caps the broadcast size: only common tokens, with a relative frequency above 1 / MAX_COMMON_TOKENS, are broadcast.
MAX_COMMON_TOKENS = 1 << 22
PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare array<long>"
)


@dataclass(frozen=True)
class TokenCounts:
    """A materialized ``table`` (``token``, ``count``), its total and distinct counts, and broadcast common tokens."""

    table: DataFrame
    total: int
    distinct: int
    common: Broadcast


def split_tokens(texts: pa.Array) -> Words:
    """Split each text into ASCII-lowercased words and append an empty word as the end-of-text token."""
    codes, vocab = split_words(pc.ascii_lower(texts))
    return Words(codes.ended_by(len(vocab)), pa.concat_arrays([vocab, pa.array([b""])]))


def count_tokens(texts_df: DataFrame) -> TokenCounts:
    """Count the tokens in the ``text`` column, keyed by their 64-bit hash."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", WORD_BATCH_BYTES):
            codes, vocab = split_tokens(batch["text"])
            yield pa.record_batch(
                {
                    "token": hash_strings(vocab).view(np.int64),
                    "count": np.bincount(codes.values),
                }
            )

    partial_counts_df = map_batches(
        texts_df.select("text"),
        lambda batches: preaggregate_counts(count_per_batch(batches), ["token"]),
        "token long, count long",
    )
    counts_df = materialize_and_cleanup(
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )
    n_total, n_distinct = counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    common_tokens = (
        counts_df.where(F.col("count") > n_total / MAX_COMMON_TOKENS)
        .toArrow()
        .sort_by("token")
    )
    lookup_arrays = common_tokens["token"].to_numpy(), common_tokens["count"].to_numpy()
    return TokenCounts(
        counts_df,
        n_total,
        n_distinct,
        texts_df.sparkSession.sparkContext.broadcast(lookup_arrays),
    )


def score_common_tokens(
    tokens: Words, common_tokens: tuple[np.ndarray, np.ndarray]
) -> dict[str, np.ndarray | pa.Array]:
    """Return the ``PARTIAL_SCORES_SCHEMA`` columns: each text's common-token sums and its rare token hashes."""
    common_hashes, counts = common_tokens
    hashes = hash_strings(tokens.distinct).view(np.int64)
    sort_order = np.argsort(hashes)
    indices = np.empty(len(hashes), np.int64)
    indices[sort_order] = np.searchsorted(common_hashes, hashes[sort_order])
    is_common = indices < len(common_hashes)
    is_common[is_common] = common_hashes[indices[is_common]] == hashes[is_common]
    log_counts = np.zeros(len(hashes))
    log_counts[is_common] = np.log10(counts[indices[is_common]] + SMOOTHING)
    codes = tokens.codes
    rare_codes = tokens.codes.where(~is_common[tokens.codes.values])
    return {
        "n_tokens": codes.sizes,
        "n_known": codes.sizes - rare_codes.sizes,
        "log_counts": RaggedArray(log_counts[codes.values], codes.bounds).sums(),
        "rare": RaggedArray(hashes[rare_codes.values], rare_codes.bounds).to_lists(),
    }


def finalize_scores(partial_scores_df: DataFrame, counts: TokenCounts) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` from partial scores.

    ``serial`` must be unique. Rare tokens are joined to the full count table, so the result is exact at any scale.
    """
    log_count = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    rare_scores_df = (
        partial_scores_df.select("serial", F.explode("rare").alias("token"))
        .join(counts.table, "token", "left")
        .groupBy("serial")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(log_count).alias("rare_log_counts"),
        )
    )
    log_total = F.log10(F.lit(counts.total + SMOOTHING * (counts.distinct + 1)))
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    return partial_scores_df.join(rare_scores_df, "serial", "left").select(
        "serial",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
    )
