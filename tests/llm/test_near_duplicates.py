"""Test near-duplicate detection for documents and vectors against a brute-force all-pairs comparison."""

import math
import random
import string
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from lanewise.llm import components, embedding_dedup, minhash_dedup
from lanewise.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64
from lanewise.llm.cap_filters import CapFilters, normalize_rows
from lanewise.llm.components import connected_components
from lanewise.llm.embedding_dedup import find_similar_vectors
from lanewise.llm.minhash_dedup import (
    SimilarityConfig,
    find_near_duplicates,
    super_minhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    get_component_labels,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def apply_random_edits(rng, text, num_edits):
    tokens = text.split(" ")
    for pos in rng.sample(range(len(tokens)), num_edits):
        tokens[pos] = generate_random_text(rng, 1)
    return " ".join(tokens)


def test_duplicate_groups_match_brute_force_with_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", 2000)
    rng = random.Random(1)
    base_text = generate_random_text(rng, 150)
    boilerplate = generate_random_text(rng, 100)
    long_text = generate_random_text(rng, 20_000)
    threshold_words = generate_random_text(rng, 24).split()
    edit_chain = [generate_random_text(rng, 100)]
    while len(edit_chain) < 15:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É" * 70,
        long_text,
        apply_random_edits(rng, long_text, 30),
        *edit_chain,
        *[base_text] * 30,
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(80)]
    texts += [
        f"{boilerplate} {generate_random_text(rng, rng.randint(5, 25))}"
        for _ in range(80)
    ]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:21]),
        " ".join(threshold_words[4:]),
    ]
    docs = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs.items()}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and 185 * len(a & b) >= 85 * (len(a) + len(b))
    ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in get_component_labels(docs, edges).items()
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, docs.items())),
        SimilarityConfig(0.85),
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_handles_duplicate_and_null_doc_ids(spark):
    first, second = (
        generate_random_text(random.Random(seed), count)
        for seed, count in ((2, 30), (3, 20))
    )
    docs_df = make_documents_df(
        spark,
        [(5, first), (5, first), (5, second), (7, first), (3, second), (None, first)],
    )
    expected = {
        (3, 16, 3, True),
        (5, 26, 3, False),
        (7, 26, 3, False),
        (None, 26, None, True),
    }
    actual = find_near_duplicates(docs_df).collect()
    assert len(actual) == 4 and set(actual) == expected


def test_early_stopping_does_not_change_signatures():
    rng, size = np.random.default_rng(4), 16
    sets = RaggedArray.of_sizes(
        rng.integers(0, 2**62, 1 + 3 + 60), np.array([1, 3, 60])
    )
    expected = np.full((3, size), np.iinfo(np.int64).max)
    for set_idx, element in zip(sets.owners(), sets.values.view(np.uint64)):
        slots = list(range(size))
        for rank, hash_value in enumerate(
            mix64(element + np.arange(1, size + 1, dtype="u8") * GOLDEN_GAMMA).tolist()
        ):
            swap_idx = rank + ((hash_value >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_idx] = slots[swap_idx], slots[rank]
            expected[set_idx, slots[rank]] = min(
                expected[set_idx, slots[rank]], (rank << 32) + hash_value % 2**32
            )
    assert (super_minhash(sets, size) == expected).all()


def test_signatures_are_unbiased_with_lower_variance_than_independent_hashes():
    trials, size = 400, 128
    elements = np.random.default_rng(5).integers(0, 2**62, (trials, 40))
    overlapping_sets = (
        RaggedArray.of_sizes(subset.ravel(), np.full(trials, 30))
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = np.equal(
        *(super_minhash(sets, size) for sets in overlapping_sets)
    ).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.01
    assert estimates.var() < 0.7 * 0.5 * 0.5 / size


def test_connected_components_of_path_and_star_graphs_across_many_partitions(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 200)
    rng = random.Random(6)
    nodes = rng.sample(range(-5000, 5000), 1500)
    edges = [*pairwise(nodes[:400]), *((nodes[400], node) for node in nodes[400:1200])]
    edges += [(rng.choice(nodes[1200:]), rng.choice(nodes[1200:])) for _ in range(200)]
    actual = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    ).collect()
    assert sorted(actual) == sorted(
        pair
        for pair in get_component_labels(nodes, edges).items()
        if pair[0] != pair[1]
    )


def create_vectors_df(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def test_similar_vectors_match_brute_force_with_dense_clusters_and_split_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(7)
    centroids = rng.standard_normal((40, 32))
    vector_groups = [
        centroids,
        centroids + 0.3 * rng.standard_normal((40, 32)),
        np.tile(centroids[1], (50, 1)),
    ]
    vector_groups += [
        centroids[0] + noise * rng.standard_normal((count, 32))
        for noise, count in ((0.05, 90), (0.3, 40))
    ]
    vectors = rng.permutation(np.concatenate(vector_groups))
    labels = (rng.random(len(vectors)) < 0.15).astype(int)
    unit_vectors = normalize_rows(vectors)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    roots = get_component_labels(range(len(vectors)), np.argwhere(adjacency).tolist())
    vectors_df = create_vectors_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    actual = sorted(
        find_similar_vectors(with_conflicting_columns(vectors_df)).collect()
    )
    degrees = np.array([row.n_links for row in actual])
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.99 * adjacency.sum()
    assert [(row.component_id, row.kept) for row in actual] == [
        (root, root == node) for node, root in roots.items()
    ]


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0, 0.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    rows += [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (2, [1e300, 1e298], 0),
        (3, [1e-300, 0.0], 0),
        (4, [0.0, 1.0], 0),
    ]
    actual = find_similar_vectors(create_vectors_df(spark, rows)).collect()
    expected_singletons = {
        (vec_id, 0, vec_id, True) for vec_id, _, _ in rows if vec_id not in (1, 2, 3)
    }
    assert len(actual) == len(rows) - 1
    assert set(actual) == expected_singletons | {
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
    }


def test_empty_vector_table_returns_no_rows(spark):
    assert find_similar_vectors(create_vectors_df(spark, [])).collect() == []


def test_decode_returns_exactly_the_caps_containing_each_vector():
    filters = CapFilters(24, 40_000, 0.9, 0.99, 0)
    vectors = normalize_rows(np.random.default_rng(8).standard_normal((100, 24)))
    first_scores, second_scores = filters.block_scores(vectors)
    scores = (first_scores[:, :, None] + second_scores[:, None, :]).reshape(100, -1)
    decoded = filters.decode(vectors)
    for i, row in enumerate(scores):
        caps = set(decoded.take([i]).values.tolist())
        assert set(np.flatnonzero(row > filters.height + 1e-5)) <= caps
        assert caps <= {row.argmax(), *np.flatnonzero(row > filters.height - 1e-5)}


def test_pairs_at_threshold_share_a_cap_and_unrelated_pairs_do_not():
    base, orthogonal = normalize_rows(
        np.random.default_rng(9).standard_normal((2, 600, 64))
    )
    orthogonal = normalize_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    filters = CapFilters(64, 4_000_000, 0.93, 0.99, 0)
    base_caps, near_caps, far_caps = map(
        filters.decode,
        (base, 0.93 * base + math.sqrt(1 - 0.93**2) * orthogonal, orthogonal),
    )

    def compute_collision_rate(other_caps):
        return np.mean(
            [
                np.isin(base_caps.take([i]).values, other_caps.take([i]).values).any()
                for i in range(len(base_caps))
            ]
        )

    assert (
        compute_collision_rate(near_caps) >= 0.97
        and compute_collision_rate(far_caps) < 0.02
    )
