"""Embedding deduplication using spherical-cap filters to find candidates and cosine similarity to verify them."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lanewise.llm.arrays import RaggedArray, count_intersections
from lanewise.llm.buckets import (
    compare_blocks,
    find_candidate_buckets,
    assign_comparison_blocks,
)
from lanewise.llm.cap_filters import cap_filters, normalize_rows
from lanewise.llm.components import connected_components, union_find
from lanewise.llm.tasks import Batches, map_batches, materialize_and_cleanup
from lanewise.operators.combine import join_skewed_lookup
from lanewise.sources.scratch import release

BLOCK_VECTORS = 256
# Caps per vector in the largest label group, set high enough that unrelated vectors rarely collide.
CAPS_PER_VECTOR = 4096
# Buckets above this size are searched for a dense core cluster.
LARGE_BUCKET_SIZE = 32
_ROUNDING_MARGIN = 1e-9


def find_similar_vectors(
    vectors: DataFrame, threshold: float = 0.93, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Input rows (``vec_id``, ``embedding``, ``label``) get an edge if they share a label and a filter and their
    double-precision cosine similarity is at least ``threshold``. ``recall`` is the fraction of pairs found
    exactly at the threshold; it is higher for more similar pairs. ``component_id`` is the smallest id in
    the connected component, and that vector is the one kept.

    Edges are counted during verification and never materialized. Identical vectors are deduplicated
    before the search, and the dense core of a large bucket is a clique that needs no pairwise comparison.

    A vector has no edges if it or its label is null, if it is zero or empty, or if an element is null or
    non-finite. Vectors of different dimensions never match. For duplicate ids, the row with the greatest
    (label, embedding) is used. A row with a null id has no edges and a null component, and is kept. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        "label",
        F.col("embedding").cast("array<double>"),
    )
    deduplicated = (
        rows.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max(F.struct("label", "embedding")).alias("row"))
    )
    labelled = deduplicated.selectExpr(
        "id", "string(row.label) AS label", "row.embedding"
    ).where("label IS NOT NULL")
    unit_vectors = materialize_and_cleanup(
        map_batches(
            labelled,
            _normalize_embeddings,
            "id long, label string, digest binary, unit array<double>",
        ),
        "units",
    )
    digest_groups = unit_vectors.groupBy("label", "digest").agg(
        F.min("id").alias("first"), F.count("*").alias("weight")
    )
    unit_vectors = unit_vectors.join(
        materialize_and_cleanup(digest_groups.where("weight > 1"), "copies"),
        ["label", "digest"],
        "left",
    ).selectExpr(
        "id",
        "label",
        "unit",
        "coalesce(first, id) AS first",
        "coalesce(weight, 1) AS weight",
    )
    matches = _find_edges(
        unit_vectors.where("id = first").drop("first"), threshold, recall, seed
    )

    edges = matches.selectExpr("id AS node", "parent").union(
        unit_vectors.where("id != first").select("id", "first")
    )
    neighbor_counts = matches.groupBy(F.col("id").alias("first")).agg(
        F.sum("partners").alias("partners")
    )
    degrees = join_skewed_lookup(unit_vectors, neighbor_counts, "first").selectExpr(
        "id", "coalesce(partners, 0) + weight - 1 AS n_links"
    )
    return (
        deduplicated.select("id")
        .join(degrees, "id", "left")
        .join(connected_components(edges).toDF("id", "parent"), "id", "left")
        .unionByName(rows.where("id IS NULL").select("id"), allowMissingColumns=True)
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(parent, id) AS component_id",
            "parent IS NULL AS kept",
        )
    )


def _group_by_dimension(
    batches: Batches, column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by vector dimension and yield (rows, vector matrix) pairs, skipping empty vectors."""
    for batch in batches:
        vectors = RaggedArray.from_lists(batch[column])
        for dimension in np.unique(vectors.sizes[vectors.sizes > 0]):
            indices = np.flatnonzero(vectors.sizes == dimension)
            yield batch.drop_columns(column).take(indices), vectors.take(
                indices
            ).values.reshape(-1, dimension)


def _normalize_embeddings(batches: Batches) -> Batches:
    for rows, vectors in _group_by_dimension(batches, "embedding"):
        is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        unit_vectors = normalize_rows(vectors[is_valid])
        digests = pa.array(map(xxh3_128_digest, unit_vectors), pa.binary())
        unit_column = RaggedArray.of_sizes(
            unit_vectors.ravel(), np.full(len(unit_vectors), unit_vectors.shape[1])
        ).to_lists()
        yield rows.filter(is_valid).append_column("digest", digests).append_column(
            "unit", unit_column
        )


def _find_edges(
    unit_vectors: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    """Return materialized rows of ``id``, a partial edge count (``partners``) and a connected vector (``parent``)."""
    max_label_size = (
        unit_vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )

    def assign_caps(batches: Batches) -> Batches:
        for rows, vectors in _group_by_dimension(batches, "unit"):
            filters = cap_filters(
                vectors.shape[1],
                CAPS_PER_VECTOR * max_label_size,
                threshold,
                recall,
                seed,
            )
            yield rows.append_column("caps", filters.decode(vectors).to_lists())

    schema = "id long, label string, length int, caps array<long>"
    caps = materialize_and_cleanup(
        map_batches(
            unit_vectors.selectExpr("id", "label", "size(unit) AS length", "unit"),
            assign_caps,
            schema,
        ),
        "caps",
    )
    memberships = caps.withColumn("cap", F.explode("caps")).selectExpr(
        "xxhash64(label, length, cap) AS bucket", "id"
    )
    buckets = find_candidate_buckets(memberships)
    core_clusters = _find_core_clusters(buckets, unit_vectors, threshold)
    members = buckets.join(core_clusters, "id", "left").selectExpr(
        "bucket", "id", "coalesce(parent, id) AS clan", "1 AS load"
    )
    blocks = assign_comparison_blocks(members, BLOCK_VECTORS)
    buckets_by_id = blocks.groupBy("id").agg(F.collect_list("bucket").alias("earlier"))
    tiles = blocks.join(buckets_by_id, "id").join(unit_vectors, "id")
    tiles = tiles.withColumn(
        "earlier", F.filter("earlier", lambda bucket: bucket < F.col("bucket"))
    )
    verified = compare_blocks(
        tiles,
        partial(_find_tile_edges, threshold),
        "id long, partners long, parent long",
    )
    edges = materialize_and_cleanup(verified.unionByName(core_clusters), "links")
    release(caps, buckets, core_clusters, blocks)
    return edges


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _find_core_clusters(
    buckets: DataFrame, unit_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return materialized (``id``, ``partners``, ``parent``) rows for vectors near their largest bucket's centroid.

    By the triangle inequality, any two vectors within half the threshold angle of a centroid meet the threshold.
    """
    large_buckets = buckets.where(F.col("members") > LARGE_BUCKET_SIZE)
    largest_bucket_by_id = large_buckets.groupBy("id").agg(
        F.max_by("bucket", F.struct("members", "bucket")).alias("bucket")
    )
    candidates = largest_bucket_by_id.join(unit_vectors, "id").withColumn(
        "core", F.struct("bucket", "label", F.size("unit"))
    )
    centroids = (
        candidates.select("core", F.posexplode("unit"))
        .groupBy("core", "pos")
        .agg(F.sum((F.col("col") * 1e6).cast("long")).cast("double").alias("total"))
        .groupBy("core")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))
            .getField("total")
            .alias("centre")
        )
    )
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    is_close = _dot("unit", "centre") > min_cosine * F.sqrt(_dot("centre", "centre"))
    core_members = materialize_and_cleanup(
        join_skewed_lookup(candidates, centroids, "core")
        .where(is_close)
        .select("id", "core", "weight"),
        "inner",
    )
    totals = core_members.groupBy("core").agg(
        F.sum("weight").alias("total"), F.min("id").alias("parent")
    )
    core_clusters = materialize_and_cleanup(
        join_skewed_lookup(core_members, totals, "core").selectExpr(
            "id", "total - weight AS partners", "parent"
        ),
        "cores",
    )
    release(core_members)
    return core_clusters


def _find_tile_edges(
    threshold: float, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> Batches:
    """Verify a tile's candidate pairs, counting each only in its first shared bucket and skipping same-core pairs."""
    vectors = RaggedArray.from_lists(tile["unit"])
    dimensions = vectors.sizes
    padded = np.zeros((len(vectors), dimensions.max()))
    padded[np.arange(padded.shape[1]) < dimensions[:, None]] = vectors.values
    cluster_ids = tile["clan"].to_numpy()
    adjacency = (padded[left] @ padded[right].T >= threshold) & (
        cluster_ids[left, None] != cluster_ids[right]
    )
    if not adjacency.any():
        return
    labels = tile["label"].dictionary_encode().indices.to_numpy()
    earlier_buckets = RaggedArray.from_lists(tile["earlier"])
    adjacency &= (labels[left, None] == labels[right]) & (
        dimensions[left, None] == dimensions[right]
    )
    adjacency &= (
        count_intersections(earlier_buckets.take(left), earlier_buckets.take(right))
        == 0
    )
    weights = tile["weight"].to_numpy()
    neighbor_counts = np.zeros(len(vectors), np.int64)
    neighbor_counts[left], neighbor_counts[right] = (
        adjacency @ weights[right],
        weights[left] @ adjacency,
    )
    rows, columns = np.nonzero(adjacency)
    nodes, roots = union_find(left[rows], right[columns])
    ids = tile["id"].to_numpy()
    yield pa.record_batch(
        {"id": ids[nodes], "partners": neighbor_counts[nodes], "parent": ids[roots]}
    )
