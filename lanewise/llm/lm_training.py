"""Train the attention model on a corpus's subword ids, using data-parallel training with parameter averaging."""

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import RaggedArray
from lanewise.llm.attention import Architecture, AttentionModel, init_weights
from lanewise.llm.tasks import (
    Batches,
    preaggregate_counts,
    map_batches,
    map_groups,
    split_batches,
)

SHARD_IDS = 1 << 21
WAVE_GROWTH = 4
# Parameter averaging only works well once the weights have stabilised, so the first shard gets several passes.
WARM_UP_PASSES = 3
FIRST_RATE, LAST_RATE = 0.07, 0.001
_UNSEEN_COUNT = 0.1
# Weights are quantised to multiples of this before averaging, so the result is independent of task completion order.
_PRECISION = 2.0**-20


@dataclass(frozen=True)
class SubwordModel:
    """A language model over a subword vocabulary whose last id is the end-of-text token.

    Each frequent id maps to its own network symbol. All other ids share the last symbol and split its
    probability in proportion to their counts; ``log_shares`` holds the log of each id's share.
    """

    architecture: Architecture
    weights: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray

    def to_symbols(self, ids: RaggedArray) -> RaggedArray:
        return RaggedArray(self.symbols.take(ids.values), ids.bounds)

    def log10_probabilities(self, ids: RaggedArray) -> np.ndarray:
        """Return the log10 probability of each text, summed over its ids."""
        log_probs = AttentionModel(self.architecture, self.weights).log_probabilities(
            self.to_symbols(ids)
        )
        return RaggedArray(
            log_probs.values + self.log_shares.take(ids.values), ids.bounds
        ).sums() / math.log(10)


def id_type(vocab_size: int) -> np.dtype:
    """Return the dtype used to pack ids into the binary ``ids`` column for this vocabulary size."""
    return np.min_scalar_type(vocab_size - 1)


def train_model(
    texts: DataFrame, vocab_size: int, architecture: Architecture, seed: int
) -> SubwordModel:
    """Train a model on every id in the materialized (``serial``, ``ids``) rows.

    Rows are hash-partitioned into shards of about ``SHARD_IDS`` ids, which are trained in waves of
    increasing size. All shards in a wave start from the same weights, and the mean of their trained
    weights initialises the next wave.
    """
    id_counts = _count_ids(texts, vocab_size)
    model = _init_model(id_counts + _UNSEEN_COUNT, architecture, seed)
    n_shards = math.ceil(id_counts.sum() / SHARD_IDS)
    wave_bounds = [0]
    while wave_bounds[-1] < n_shards:
        wave_bounds.append(wave_bounds[-1] * WAVE_GROWTH + 1)
    sharded = texts.select(
        F.pmod(F.xxhash64(F.lit(seed), "serial"), F.lit(n_shards)).alias("shard"),
        "serial",
        "ids",
    )
    for (start, end), rates in zip(
        pairwise(wave_bounds),
        pairwise(np.linspace(FIRST_RATE, LAST_RATE, len(wave_bounds))),
    ):
        wave = sharded.where(F.col("shard").between(start, end - 1))
        shard_weights = map_groups(
            wave,
            ["shard"],
            partial(_train_shard, model, rates, seed),
            "weights array<long>",
        )
        mean_weights = (
            shard_weights.select(F.posexplode("weights"))
            .groupBy("pos")
            .agg(F.avg("col").alias("mean"))
            .toArrow()
        )
        if len(mean_weights):
            model = replace(
                model,
                weights=(
                    mean_weights.sort_by("pos")["mean"].to_numpy() * _PRECISION
                ).astype(np.float32),
            )
    return model


def _count_ids(texts: DataFrame, vocab_size: int) -> np.ndarray:
    def count_per_batch(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            counts = np.bincount(
                RaggedArray.from_binary(batch["ids"], id_type(vocab_size)).values
            )
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    partial_counts = map_batches(
        texts.select("ids"),
        lambda batches: preaggregate_counts(count_per_batch(batches), ["id"]),
        "id long, count long",
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["count"].to_numpy(), vocab_size)


def _init_model(
    id_counts: np.ndarray, architecture: Architecture, seed: int
) -> SubwordModel:
    """Initialise a model, mapping end-of-text to the boundary symbol and ranking other ids by descending count."""
    ranks = np.append(np.argsort(np.argsort(-id_counts[:-1], kind="stable")) + 1, 0)
    symbols = np.minimum(ranks, architecture.symbols - 1).astype(
        id_type(architecture.symbols)
    )
    symbol_counts = np.bincount(symbols, id_counts, architecture.symbols).clip(
        min=_UNSEEN_COUNT
    )
    weights = init_weights(architecture, symbol_counts, seed)
    return SubwordModel(
        architecture, weights, symbols, np.log(id_counts / symbol_counts[symbols])
    )


def _train_shard(
    model: SubwordModel, rates: tuple[float, float], seed: int, batches: Batches
) -> Batches:
    shard = pa.concat_batches(list(batches)).sort_by("serial")
    sequences = model.to_symbols(
        RaggedArray.from_binary(shard["ids"], id_type(len(model.symbols)))
    )
    network = AttentionModel(model.architecture, model.weights)
    shard_index = shard["shard"][0].as_py()
    rng = np.random.default_rng([seed, shard_index])
    n_passes = 1 if shard_index else WARM_UP_PASSES
    for pass_rates in pairwise(np.linspace(*rates, n_passes + 1)):
        network.train(sequences, pass_rates, rng)
    yield pa.record_batch(
        {"weights": [np.rint(network.flat / _PRECISION).astype(np.int64)]}
    )
