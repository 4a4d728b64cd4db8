"""Mix sources to target weights by upsampling and downsampling their documents, using only Spark SQL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.rows import unwrap_with_results, wrap_row
from lanewise.llm.words import extract_words
from lanewise.operators.combine import join_null_safe
from lanewise.sources.scratch import materialize, release

# Either a mapping from source to weight, where unlisted sources get 0, or a sequence of weights
# assigned round-robin to the sources in code-point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``draw_copies`` specifies."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("original"))
    with_copy_counts = draw_copies(
        rows, plan_mix(docs, weights, total_share, max_repeats), seed
    )
    return with_copy_counts.select(
        "original", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("original.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Return a materialized sampling plan with one row per ``source``.

    Each row has ``source_size`` in words, ``weight``, ``target`` and the sampling ``rate``. A budget of
    ``total_share`` times the total word count is allocated by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed to the other sources by
    weight. Null is treated as a separate source. A source with no words has a target and rate of 0.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_repeats) < 0:
        raise ValueError(
            "Give at least one weight, and no negative weight, share or number of repeats"
        )
    source_sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(_word_count(F.col("text"))).alias("size")
    )
    range_partitioned = source_sizes.repartitionByRange(
        F.asc_nulls_last("source")
    ).withColumn("part", F.spark_partition_id())
    source_sizes = materialize(range_partitioned, "sizes")
    sources = materialize(_assign_weights(source_sizes, weights), "sources")
    max_words = F.col("size") * float(max_repeats)
    target = F.least(
        max_words,
        F.col("weight") * _solve_words_per_weight(sources, total_share, max_words),
    )
    rate = F.least(
        F.coalesce(F.try_divide(target, F.col("size")), F.lit(0.0)),
        F.lit(float(max_repeats)),
    )
    columns = [
        F.col("size").alias("source_size"),
        "weight",
        target.alias("target"),
        rate.alias("rate"),
    ]
    plan = materialize(sources.select("source", *columns), "mix")
    release(source_sizes, sources)
    return plan


def draw_copies(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    ``copies`` is the source's rate, stochastically rounded: its integer part, plus one with probability
    equal to its fractional part. The random value is a hash of the seed, id and text, so reruns are
    deterministic, duplicate rows get the same value, and null ids need no special handling. A null text
    has size 0, and a source missing from the plan gets no copies. Other columns pass through, but the
    result columns overwrite any of the same name. Empty input returns no rows.
    """
    text = F.col("row.text").cast("string")
    rate = F.coalesce("rate", F.lit(0.0))
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "row.doc_id", text), 11
    ) / float(1 << 53)
    rows = wrap_row(docs).withColumns(
        {
            "source": F.col("row.source").cast("string"),
            "size": _word_count(text),
            "draw": uniform_draw,
        }
    )
    copies = F.floor(rate).cast("int") + (F.col("draw") < rate - F.floor(rate)).cast(
        "int"
    )
    results = F.struct("size", "source_size", "target", copies.alias("copies"))
    return unwrap_with_results(join_null_safe(rows, plan, ["source"], "left"), results)


def _word_count(text: Column) -> Column:
    return F.size(extract_words(text)).cast("long")


def _assign_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Assign a weight to each source, by name or round-robin.

    Round-robin ranks are computed within the materialized range partitions, to scale to any number of sources.
    """
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return source_sizes.select(
            "source", "size", F.coalesce(*weight_cases, F.lit(0.0)).alias("weight")
        )
    partitions = source_sizes.groupBy("part").count()
    partitions = partitions.select(
        "part",
        (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"),
    )
    rank = (
        F.col("before")
        + F.row_number().over(
            Window.partitionBy("part").orderBy(F.asc_nulls_last("source"))
        )
        - 1
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]), (rank % len(weights)).cast("int")
    )
    return source_sizes.join(partitions, "part").select(
        "source", "size", weight.alias("weight")
    )


def _solve_words_per_weight(
    sources: DataFrame, total_share: float, max_words: Column
) -> float:
    """Find the words per unit of weight at which the targets sum to the budget, by water-filling.

    The value increases each time another source reaches its cap.
    """
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * words_per_weight
        remaining_words, uncapped_weight = sources.agg(
            F.sum("size") * float(total_share)
            - F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight
