"""Near-duplicate document detection using SuperMinHash signatures, LSH banding and exact verification.

The signature algorithm follows O. Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard
Similarity Estimation" (2017).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lanewise.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    concat_ranges,
    mix64,
    count_intersections,
    slice_by_size,
)
from lanewise.llm.buckets import (
    compare_blocks,
    find_candidate_buckets,
    assign_comparison_blocks,
)
from lanewise.llm.components import EDGE_SCHEMA, connected_components, union_find
from lanewise.llm.tasks import Batches, map_texts, materialize_and_cleanup, no_broadcast
from lanewise.llm.words import split_words
from lanewise.operators.dedupe import first_per_key
from lanewise.sources.scratch import release

# Target shingles per block, and the minimum size each set counts as. The minimum also bounds the rows per block.
BLOCK_SHINGLES, LEAST_SHINGLES = 1 << 17, 1 << 10
_SHINGLE_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    ``miss_rate`` bounds the false negative rate: the probability that a pair exactly at ``threshold``
    shares no band. More similar pairs are missed far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    signature_size: int = 256
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")

    @property
    def band_size(self) -> int:
        """The largest band size that satisfies ``miss_rate``, which minimises false positive candidates."""
        sizes = range(1, self.signature_size + 1)
        miss_rates = {
            size: (1 - self.threshold**size) ** (self.signature_size // size)
            for size in sizes
        }
        return max(
            (size for size in sizes if miss_rates[size] <= self.miss_rate), default=1
        )

    def is_reached[Counts: (Column, np.ndarray)](
        self, intersection_size: Counts, size_sum: Counts
    ) -> Counts:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * (ratio.denominator + ratio.numerator)
            >= size_sum * ratio.numerator
        )


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts)).hashes()
    shingle_counts = np.where(
        words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0
    )
    starts = words.bounds[:-1] + np.arange(len(words)) * width
    padded = np.zeros(len(words.values) + (len(words) + 1) * width, np.uint64)
    padded[concat_ranges(starts, words.sizes)] = words.values
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ (hashes >> 29)) * GOLDEN_GAMMA + padded[
            offset : offset + len(hashes)
        ]
    shingles = RaggedArray.of_sizes(
        hashes[concat_ranges(starts, shingle_counts)].view(np.int64), shingle_counts
    )
    for start, end in pairwise(shingles.bounds.tolist()):
        shingles.values[start:end].sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.bounds] = True
    return shingles.where(is_first[:-1])


def super_minhash(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``size`` slots for each set.

    The probability that two signatures match in a slot equals the sets' Jaccard similarity. Each element
    seeds its own permutation of the slots and gives the slot at rank ``j`` the candidate value ``j`` plus
    a random fraction; each slot keeps its minimum. Ranks are processed in order, and a set stops early
    once all its slots are filled, since a higher rank cannot produce a lower value.
    """
    signatures = np.full((len(sets), size), np.iinfo(np.int64).max)
    identity_permutation = np.arange(size, dtype=np.min_scalar_type(size - 1))
    all_set_indices = sets.owners()
    for start in range(0, len(all_set_indices), _SHINGLE_BATCH_SIZE):
        set_indices = all_set_indices[start : start + _SHINGLE_BATCH_SIZE]
        batch_signatures = signatures[set_indices[0] : set_indices[-1] + 1]
        set_indices = set_indices - set_indices[0]
        rng_states = sets.values[start : start + _SHINGLE_BATCH_SIZE].view(np.uint64)
        permutations = np.tile(identity_permutation, len(set_indices))
        offsets = np.arange(len(set_indices)) * size
        for rank in range(size):
            rng_states = rng_states + GOLDEN_GAMMA
            random_bits = mix64(rng_states)
            swap_indices = (
                offsets
                + rank
                + (((random_bits >> 32) * (size - rank)) >> 32).view(np.int64)
            )
            slots = permutations[swap_indices]
            permutations[swap_indices] = permutations[offsets + rank]
            np.minimum.at(
                batch_signatures.ravel(),
                set_indices * size + slots,
                (random_bits & 0xFFFFFFFF).view(np.int64) + (rank << 32),
            )
            is_active = (batch_signatures.max(axis=1) >> 32 > rank)[set_indices]
            if not is_active.any():
                break
            if not is_active.all():
                rng_states = rng_states[is_active]
                set_indices = set_indices[is_active]
                offsets = offsets[is_active]
    return signatures


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are compared as sets of ASCII-lowercased word shingles. Two documents share an edge if the
    Jaccard similarity of their full sets meets the threshold. ``component_id`` is the smallest id in
    the connected component, and that document is the one kept.

    Identical sets are deduplicated before the search. Each bucket member is first compared with the
    bucket leader, which resolves duplicate clusters in linear time. Members that are still unconnected
    are then compared block by block, so no match within a bucket is missed and the candidate pairs are
    never materialized.

    A null text or one without words has no shingles and no edges. Rows that share an id count as one
    document, with the edges of all their texts and the largest shingle count. A row with a null id has
    no edges and a null component, and is kept. Other columns are ignored; empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")
    )
    schema = "id long, n_shingles long, digest binary, bands array<long>"
    sketches = materialize_and_cleanup(
        map_texts(texts, partial(_compute_sketches, similarity), schema), "sketches"
    )
    valid_sketches = sketches.where("id IS NOT NULL AND n_shingles > 0")
    digest_groups = valid_sketches.groupBy("digest", "n_shingles").agg(
        F.min("id").alias("parent"),
        F.count("*").alias("copies"),
        F.any_value("bands").alias("bands"),
    )
    digest_groups = materialize_and_cleanup(digest_groups, "classes")
    duplicate_edges = valid_sketches.join(
        no_broadcast(digest_groups.where("copies > 1")), "digest"
    ).selectExpr("id AS node", "parent")
    members = digest_groups.selectExpr(
        "explode(bands) AS bucket", "parent AS id", "n_shingles"
    )
    components = _find_bucket_components(
        find_candidate_buckets(members), texts, duplicate_edges, similarity
    ).toDF("id", "parent")
    release(digest_groups)

    shingle_counts = (
        sketches.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("n_shingles").alias("n_shingles"))
    )
    return (
        shingle_counts.join(no_broadcast(components), "id", "left")
        .unionByName(
            sketches.where("id IS NULL").select("id", "n_shingles"),
            allowMissingColumns=True,
        )
        .selectExpr(
            "id AS doc_id",
            "n_shingles",
            "coalesce(parent, id) AS component_id",
            "parent IS NULL AS kept",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the smallest id in each cluster of near duplicates, preserving the columns of ``docs``.

    Rows that share an id are deduplicated to the one whose text sorts first in code-point order, nulls
    last. Rows with a null id and documents without words are always kept.
    """
    dropped_ids = materialize_and_cleanup(
        find_near_duplicates(docs, similarity)
        .where("NOT kept")
        .selectExpr("doc_id AS id"),
        "dropped",
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("row")
    )
    first_per_id = first_per_key(
        rows.where("id IS NOT NULL"), ["id"], [F.asc_nulls_last("row.text")]
    )
    return (
        first_per_id.join(no_broadcast(dropped_ids), "id", "left_anti")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )


def _compute_sketches(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    sets = build_shingle_sets(batch["text"], similarity.shingle_words)
    signature_size = similarity.signature_size
    band_size = similarity.band_size
    band_hashes = np.empty((len(sets), signature_size // band_size), np.uint64)
    # Batch sets by size, since similarly sized sets finish after about the same number of ranks.
    size_order = np.argsort(sets.sizes)
    for chunk in slice_by_size(sets.sizes[size_order], _SHINGLE_BATCH_SIZE):
        signatures = super_minhash(sets.take(size_order[chunk]), signature_size)
        slot_hashes = mix64(
            signatures.view(np.uint64)
            + np.arange(signature_size, dtype=np.uint64) * GOLDEN_GAMMA
        )
        band_hashes[size_order[chunk]] = (
            slot_hashes[:, : signature_size // band_size * band_size]
            .reshape(len(slot_hashes), -1, band_size)
            .sum(axis=2)
        )
    return pa.record_batch(
        {
            "id": batch["id"],
            "n_shingles": sets.sizes,
            "digest": [
                xxh3_128_digest(sets.values[start:end])
                for start, end in pairwise(sets.bounds.tolist())
            ],
            "bands": RaggedArray.of_sizes(
                band_hashes.view(np.int64).ravel(),
                np.full(len(sets), signature_size // band_size),
            ).to_lists(),
        }
    )


def _find_bucket_components(
    buckets: DataFrame,
    texts: DataFrame,
    duplicate_edges: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the connected components of the exact-duplicate edges and all similarity edges within buckets."""

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = build_shingle_sets(
            batch["text"], similarity.shingle_words
        ).to_lists()
        return pa.record_batch({"id": batch["id"], "shingles": shingles})

    candidates = texts.join(
        no_broadcast(buckets.select("id").distinct()), "id", "left_semi"
    ).distinct()
    sets = materialize_and_cleanup(
        map_texts(candidates, shingle_batch, "id long, shingles array<long>"),
        "shingles",
    )
    leader_components = connected_components(
        _find_leader_edges(buckets, sets, similarity)
    )
    members = buckets.where("members > 2 AND id != leader").join(
        leader_components.toDF("id", "clan"), "id", "left"
    )
    load = F.greatest("n_shingles", F.lit(LEAST_SHINGLES))
    blocks = assign_comparison_blocks(
        members.withColumns({"clan": F.coalesce("clan", "id"), "load": load}),
        BLOCK_SHINGLES,
    )
    pruned_blocks = _prune_isolated_members(blocks, sets, similarity).join(
        no_broadcast(sets), "id"
    )
    block_edges = compare_blocks(
        pruned_blocks, partial(_find_tile_edges, similarity), EDGE_SCHEMA
    )
    components = connected_components(
        duplicate_edges.union(leader_components).union(block_edges)
    )
    release(buckets, sets, blocks)
    return components


def _find_leader_edges(
    buckets: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = buckets.where("id != leader").select("id", "leader").distinct()
    intersection_size = F.size(F.array_intersect("shingles", "others")).cast("long")
    return (
        pairs.join(no_broadcast(sets), "id")
        .join(no_broadcast(sets.toDF("leader", "others")), "leader")
        .where(
            similarity.is_reached(
                intersection_size, F.size("shingles").cast("long") + F.size("others")
            )
        )
        .selectExpr("id AS node", "leader AS parent")
    )


def _prune_isolated_members(
    blocks: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove members of multi-block buckets that provably have no match in those buckets.

    Boilerplate creates large buckets of otherwise dissimilar documents. A document cannot meet the
    threshold if too many of its shingles occur in no other member of a multi-block bucket.
    """
    multi_block_members = blocks.where("blocks > 1")
    if not multi_block_members.count():
        return blocks
    member_sets = sets.join(no_broadcast(multi_block_members), "id", "left_semi")
    shingles = member_sets.selectExpr(
        "id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    max_overlap = F.col("size") - F.col("count")
    isolated_members = (
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        .where("holders = 1")
        .groupBy("id", "size")
        .count()
        .where(~similarity.is_reached(max_overlap, F.col("size") + max_overlap))
        .join(member_sets.groupBy("id").count().where("count > 1"), "id", "left_anti")
    )
    return blocks.where("blocks = 1").unionByName(
        multi_block_members.join(isolated_members, "id", "left_anti")
    )


def _find_tile_edges(
    similarity: SimilarityConfig,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
) -> Batches:
    """Yield a spanning forest over the components (``clan``) that a tile's similar pairs connect."""
    sets = RaggedArray.from_lists(tile["shingles"])
    component_ids = tile["clan"].to_numpy()
    _, shingle_codes, doc_frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    shared_shingles = sets.where(doc_frequencies[shingle_codes] > 1)
    intersection_sizes = count_intersections(
        shared_shingles.take(left), shared_shingles.take(right)
    )
    rows, columns = np.nonzero(
        similarity.is_reached(
            intersection_sizes, sets.sizes[left, None] + sets.sizes[right]
        )
    )
    nodes, roots = union_find(component_ids[left[rows]], component_ids[right[columns]])
    yield pa.record_batch(
        {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
    )
