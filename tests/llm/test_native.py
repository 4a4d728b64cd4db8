"""Test fingerprinting, license scanning and source mixing, which run natively in Spark without Python UDFs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lanewise.llm import fingerprints, queries
from lanewise.llm.fingerprints import (
    containment,
    fingerprint,
    fingerprint_documents,
    merge,
    estimate_jaccard,
)
from lanewise.llm.license_templates import TEMPLATES, LICENSE_TEXTS
from lanewise.llm.licenses import scan_licenses
from lanewise.llm.mixing import draw_copies, mix_sources, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_text,
    with_conflicting_columns,
    words,
)


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )


def test_fingerprint_keeps_exactly_the_shingle_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS, "ha " * 50, generate_random_text(random.Random(1), 5000)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "no id"), *enumerate(texts)])
    ).withColumn("fingerprint", F.lit(1))
    result_df = fingerprint_documents(docs_df).withColumn(
        "whole", fingerprint(F.col("text"), 1.0)
    )
    assert_native_plan(result_df)
    for row in result_df.collect():
        tokens = words(row.text)
        shingles = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
        }
        assert len(row.whole.hashes) == len(shingles)
        assert row.fingerprint.hashes == [
            value for value in row.whole.hashes if value < 2**60
        ]


def test_similarity_estimates_for_unequal_text_sizes_and_merged_sketches(spark):
    shared_text, filler, other = (
        generate_random_text(random.Random(count), count)
        for count in (2000, 40_000, 2001)
    )
    texts = {
        "part": shared_text,
        "whole": f"{filler} {shared_text}",
        "half": f"{shared_text} {other}",
        "other": other,
        "a": "x",
        "b": "y",
    }
    sketches_df = spark.createDataFrame([texts]).select(
        *(fingerprint(F.col(name)).alias(name) for name in texts)
    )
    part, whole, half, other, a, b = map(F.col, texts)
    estimates_df = sketches_df.select(
        containment(part, whole),
        containment(half, whole),
        containment(half, merge(whole, other)),
        estimate_jaccard(part, whole),
        estimate_jaccard(part, other),
        estimate_jaccard(a, a),
        estimate_jaccard(a, b),
    )
    approx = pytest.approx
    assert estimates_df.first() == (
        1,
        approx(0.5, abs=0.08),
        approx(1, abs=0.01),
        approx(1 / 21, abs=0.01),
        0,
        1,
        0,
    )


def test_estimates_corpus_containment(spark):
    first, second, third = (
        generate_random_text(random.Random(seed), 800) for seed in range(3)
    )
    corpus_df = fingerprint_documents(
        make_documents_df(spark, [(1, first), (2, second), (2, second), (3, None)])
    )
    docs_df = fingerprint_documents(
        make_documents_df(spark, [(1, f"{first} {second}"), (2, third), (3, None)])
    )
    actual = dict(
        fingerprints.estimate_corpus_containment(docs_df, corpus_df).collect()
    )
    assert actual == {1: pytest.approx(1, abs=0.02), 2: 0, 3: 0}
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def create_files_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, path string, text string"
    ).coalesce(2)


def test_licenses_are_declared_or_inherited_from_nearest_directory(spark):
    filler = "\n".join(
        generate_random_text(random.Random(seed), 12) for seed in range(3000)
    )
    header = "\n".join(
        f"# {line}"
        for line in LICENSE_TEXTS["Apache-2.0"].replace(". ", ".\n\n").splitlines()
    )
    # The project and its owner are fictional.
    rows = [
        (
            1,
            "p/LICENSE",
            f"Copyright 2020 Example Owner\nAll rights reserved.\n\n{LICENSE_TEXTS['BSD-3-Clause']}",
        ),
        (2, "p/a/b/deep.py", filler),
        (3, "p/vendor/COPYING.txt", LICENSE_TEXTS["GPL-2.0"]),
        (4, "./p//vendor/x/y.c", None),
        (5, "p/vendor/own.py", f"import os\n{header}\nprint(os.name)"),
        (6, "p/vendor2/z.c", ""),
        (7, "p/odd/LICENSE", "Ask before you use it."),
        (8, "q/end.txt", f"{filler}\nreleased under the MIT licence"),
        (9, None, "SPDX-License-Identifier: CC-BY-NC-4.0"),
        (10, "pp/other.txt", "The work of the public is in the file."),
        (None, "p/twice", "x"),
        (None, "p/twice", "x"),
    ]
    result_df = scan_licenses(with_conflicting_columns(create_files_df(spark, rows)))
    assert_native_plan(result_df)
    inherited_from_root = ("BSD-3-Clause", "inherited", "p/LICENSE")
    assert Counter(
        map(
            tuple,
            result_df.select("doc_id", "license", "origin", "stated_in").collect(),
        )
    ) == Counter(
        [
            (1, "BSD-3-Clause", "own", "p/LICENSE"),
            (3, "GPL-2.0", "own", "p/vendor/COPYING.txt"),
            (4, "GPL-2.0", "inherited", "p/vendor/COPYING.txt"),
            (5, "Apache-2.0", "own", "p/vendor/own.py"),
            (8, "MIT", "own", "q/end.txt"),
            (9, "CC-BY-NC-4.0", "own", None),
            (10, None, "none", None),
            *((doc_id, *inherited_from_root) for doc_id in (2, 6, 7, None, None)),
        ]
    )


def test_each_template_matches_its_own_license(spark):
    rows = [(i, f"d{i}/LICENSE", text) for i, (_, text) in enumerate(TEMPLATES)]
    actual = sorted(
        scan_licenses(create_files_df(spark, rows))
        .select("doc_id", "license", "cosine")
        .collect()
    )
    assert actual == [
        (i, license_id, 1.0) for i, (license_id, _) in enumerate(TEMPLATES)
    ]


def test_cosine_similarity_matches_manual_calculation(spark):
    # The inverse document frequencies are 1 for "red", 1.405 for "green" and 2.099 for the out-of-vocabulary "pink".
    templates = [("A", "red green"), ("B", "red blue")]
    row = scan_licenses(
        create_files_df(spark, [(1, "f", "red green pink")]), templates, 0.5
    ).first()
    assert (row.license, row.cosine) == (
        "A",
        pytest.approx((2.9753 / (2.9753 + 4.4042)) ** 0.5, abs=1e-4),
    )
    assert scan_licenses(create_files_df(spark, []), templates).collect() == []


def test_mix_targets_are_capped_and_excess_is_redistributed(spark, many_partitions):
    sizes = {"B": 10, "a": 100, "b": 400, "c": 0, "é": 110, None: 380}
    docs_df = make_documents_df(
        spark,
        [(1, "w " * size or None, None, source) for source, size in sizes.items()],
    )
    plan = {
        row.source: (row.weight, row.target)
        for row in plan_mix(docs_df, (5, 2, 1)).collect()
    }
    assert plan == {
        "B": (5, 30),
        "a": (2, 300),
        "b": (1, 170),
        "c": (5, 0),
        "é": (2, 330),
        None: (1, 170),
    }
    targets_df = (
        plan_mix(docs_df, {"a": 1, None: 3}, total_share=0.4)
        .where("rate > 0")
        .select("source", "target")
    )
    assert dict(targets_df.collect()) == {"a": 100, None: 300}


def test_copy_counts_match_sampling_rates_regardless_of_partitioning(spark):
    rows = [
        (doc_id, "w w", None, "big" if doc_id % 5 else None) for doc_id in range(4000)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*rows, (None, "", None, "big"), (4000, None, None, "void")]
        )
    )
    weights = {"big": 1, None: 1, "void": 1}
    mixed_df = mix_sources(docs_df, weights)
    assert_native_plan(mixed_df)
    sampled_rows = draw_copies(
        docs_df.repartition(5), plan_mix(docs_df, weights)
    ).collect()
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in sampled_rows}
    )
    for source, expected_copies in (("big", {0, 1}), (None, {2, 3})):
        source_rows = [row for row in sampled_rows if row.source == source]
        assert {row.copies for row in source_rows} == expected_copies
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            4000, rel=0.05
        )


def test_source_mix_query_on_sample_data(spark, medium):
    rows = (
        queries.source_mix(spark, medium)
        .join(queries.read_table(spark, medium), "doc_id")
        .collect()
    )
    total_words = sum(len(words(row.text)) for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        total_words
    )
    assert sum(row.taken for row in rows) == pytest.approx(total_words, rel=0.1)
    assert all(
        row.size == len(words(row.text)) and row.taken <= 3 * row.size for row in rows
    )
