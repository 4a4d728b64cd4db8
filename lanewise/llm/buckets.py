"""Find candidate buckets for similarity joins and split them into tiles (block pairs) that fit in one task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.tasks import (
    Batches,
    map_groups,
    materialize_and_cleanup,
    no_broadcast,
)
from lanewise.sources.scratch import release

# Takes a tile's rows and the row indices of its left and right blocks, which are identical for a single-block tile.
TileComparator = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Batches]


def find_candidate_buckets(members_df: DataFrame) -> DataFrame:
    """Keep the rows (``bucket``, ``id``, ...) in buckets of two or more, adding ``members`` and ``leader``.

    ``members`` is the bucket size and ``leader`` is its minimum ID. Similar rows collide in many buckets,
    so buckets with identical members are deduplicated. The result is materialized.
    """
    bucket_stats_df = members_df.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.min("id").alias("leader"),
        F.bit_xor(F.xxhash64("id")).alias("roster"),
    )
    distinct_df = (
        bucket_stats_df.where("members > 1")
        .groupBy("members", "leader", "roster")
        .agg(F.min("bucket").alias("bucket"))
    )
    distinct_df = materialize_and_cleanup(distinct_df.drop("roster"), "rosters")
    candidates_df = materialize_and_cleanup(
        members_df.join(no_broadcast(distinct_df), "bucket"), "buckets"
    )
    release(distinct_df)
    return candidates_df


def assign_comparison_blocks(members_df: DataFrame, target_load: int) -> DataFrame:
    """Hash-partition the rows (``bucket``, ``id``, ``clan``, ``load``) into blocks of about ``target_load`` total load.

    Rows in the same group (``clan``) need not be compared, so buckets with a single group are dropped.
    Each bucket has ``blocks`` blocks: the first ``mixed`` hold the smaller groups, and the rest hold only
    the largest group. A bucket that fits in one block is not split. The result is materialized.
    """
    group_loads_df = members_df.groupBy("bucket", "clan").agg(
        F.sum("load").alias("load")
    )
    fits_one_block = F.col("total") <= target_load
    num_mixed_blocks = F.ceil((F.col("total") - F.col("biggest.load")) / target_load)
    layout_df = (
        group_loads_df.groupBy("bucket")
        .agg(
            F.sum("load").alias("total"),
            F.max(F.struct("load", "clan")).alias("biggest"),
        )
        .where("total > biggest.load")
        .select(
            "bucket",
            F.when(~fits_one_block, F.col("biggest.clan")).alias("largest"),
            F.when(fits_one_block, 1).otherwise(num_mixed_blocks).alias("mixed"),
            F.when(fits_one_block, 1)
            .otherwise(num_mixed_blocks + F.ceil(F.col("biggest.load") / target_load))
            .alias("blocks"),
        )
    )
    layout_df = materialize_and_cleanup(layout_df, "layout")
    block_expr = "if(clan <=> largest, mixed + pmod(xxhash64(id), blocks - mixed), pmod(xxhash64(id), mixed)) AS block"
    blocks_df = members_df.join(layout_df, "bucket").selectExpr(
        "bucket", "id", "clan", "mixed", "blocks", block_expr
    )
    blocks_df = materialize_and_cleanup(blocks_df, "blocks")
    release(layout_df)
    return blocks_df


def compare_blocks(
    blocks_df: DataFrame, comparator: TileComparator, schema: str
) -> DataFrame:
    """Apply ``comparator`` to every tile: a mixed block paired with itself or another block in its bucket."""
    partner_blocks = F.sequence(
        F.lit(0), F.expr("if(block < mixed, blocks, mixed) - 1")
    )
    tiles_df = (
        blocks_df.withColumn("partner", F.explode(partner_blocks))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner", "mixed", "blocks")
    )

    def compare_tile(batches: Batches) -> Batches:
        tile = pa.concat_batches(list(batches))
        block_ids = tile["block"].to_numpy()
        left_indices, right_indices = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("low", "high")
        )
        return (
            comparator(tile, left_indices, right_indices)
            if len(left_indices) and len(right_indices)
            else ()
        )

    return map_groups(tiles_df, ["bucket", "low", "high"], compare_tile, schema)
