"""Pack documents into training sequences with little padding and no unnecessary splits."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.arrays import RaggedArray, concat_ranges
from lanewise.llm.packing_plan import Batch, plan_packing
from lanewise.llm.rows import unwrap_with_results, wrap_row
from lanewise.llm.subwords import WORD_BATCH_BYTES, Encoder, broadcast_tokenizer
from lanewise.llm.tasks import (
    Batches,
    map_batches,
    split_batches,
    materialize_and_cleanup,
)

# Candidate (number of groups, small-piece threshold as a fraction of capacity) settings. The first has less
# rounding loss and the second finds more combinations; the plan with the fewest sequences is used.
GROUPINGS = ((512, 1 / 3), (256, 1 / 4))

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and assign the pieces to sequences with ``place_pieces``."""
    return place_pieces(
        split_into_pieces(docs, capacity, tokenizer_path, end_id), capacity
    )


def split_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length``, ``ids``.

    Each ``text`` is tokenized and terminated with ``end_id``. Only documents longer than ``capacity`` are
    split; the first piece may be shorter and the rest are full. ``start`` is the piece's token offset in
    the document, and ``ids`` holds its token ids as little-endian uint32 values.

    A null or empty text yields only ``end_id``. Each row is treated as a separate document, so duplicate
    rows are not deduplicated, and a null ``doc_id`` stays null. Other columns are ignored. Empty input
    returns no rows.
    """
    split_fn = partial(
        _tokenize_and_split,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
    )
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
        split_fn,
        _PIECE_SCHEMA,
    )


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a 0-based ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    A single plan (see ``plan_packing``) covers the whole corpus and is built from a length histogram of at
    most ``capacity`` entries. Each piece is mapped to a slot by its rank among pieces of the same ``length``.
    Ranks are computed per input partition, so a frequent length does not skew a single task. Raises
    ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    rank_cols = {
        "length": F.col("row.length"),
        "part": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    materialized_df = materialize_and_cleanup(
        wrap_row(pieces).withColumns(rank_cols), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    plans = (plan_packing(length_counts, capacity, *grouping) for grouping in GROUPINGS)
    best_plan = min(plans, key=lambda plan: sum(batch.sequences for batch in plan))
    slots_df = pieces.sparkSession.createDataFrame(_slots(best_plan))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("part"))
    rank_offsets_df = (
        materialized_df.groupBy("length", "part")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("serial")) - 1
    )
    ranked_df = materialized_df.join(rank_offsets_df, ["length", "part"]).withColumn(
        "rank", F.col("before") + local_rank
    )
    # Safe to broadcast: the plan has only a few batches per length and group, regardless of the piece count.
    placed_df = ranked_df.join(F.broadcast(slots_df), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return unwrap_with_results(
        placed_df,
        F.struct(
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        ),
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and ordered ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        placed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, piece_ids: F.concat(acc, piece_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Batches:
    encoder = Encoder(tokenizer.value)
    for batch in split_batches(batches, "text", WORD_BATCH_BYTES):
        token_ids = encoder.encode(batch["text"]).ended_by(end_id)
        piece_counts = -(-token_ids.sizes // capacity)
        doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (token_ids.sizes - (piece_counts - 1) * capacity)[
            doc_indices
        ] + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": RaggedArray.of_sizes(token_ids.values, lengths).to_binary(),
            }
        )


def _slots(plan: list[Batch]) -> pa.Table:
    """Build a lookup table that maps each length and rank range to its target sequences."""
    rows, next_rank, first_sequence = [], {}, 0
    for batch in plan:
        offset = 0
        for length, per_sequence in batch.contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + batch.sequences * per_sequence
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += batch.sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
