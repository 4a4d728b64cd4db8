"""Test pipeline stages on synthetic cases, empty-table handling, and queries against their SQL equivalents."""

import random
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from lanewise.llm import queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    generate_random_text,
    with_conflicting_columns,
    words,
)


def test_each_stage_handles_its_target_case_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    clean_texts = [
        f"{generate_random_text(rng, 100)}\n{generate_random_text(rng, 100)}"
        for _ in range(6)
    ]
    passage = " ".join(words(clean_texts[1])[30:90])
    unique_text = generate_random_text(rng, 80)
    rows = [
        (doc_id, text, "aa", ["x", "y", None][doc_id % 3])
        for doc_id, text in enumerate(clean_texts[:5])
    ]
    rows += [
        rows[4],
        (None, clean_texts[5], None, "x"),
        (10, None, "aa", "x"),
        (11, "", None, None),
        (12, "1 2", "aa", "x"),
    ]
    rows += [
        (13, clean_texts[0], "aa", "y"),
        (14, f"{clean_texts[0]} more", "aa", "y"),
        (15, f"{passage} {unique_text}", "aa", "x"),
    ]
    rows.append((16, generate_random_text(rng, 50, "αβγδε"), None, "x"))
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    results = []
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, "unused").write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())
    filtered, doc_deduped, passage_deduped, mixed, packed = results

    assert Counter(row.doc_id for row in filtered) == Counter(
        [0, 1, 2, 3, 4, 4, None, 13, 14, 15]
    )
    assert Counter(row.doc_id for row in doc_deduped) == Counter(
        [0, 1, 2, 3, 4, None, 15]
    )
    assert {row.doc_id: row.text for row in passage_deduped} == dict(
        enumerate(clean_texts[:5])
    ) | {None: clean_texts[5], 15: unique_text}
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}
        for row in passage_deduped
    )
    assert set(mixed) <= set(passage_deduped) and {0, 3, 15, None} <= {
        row.doc_id for row in mixed
    }
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_end_to_end_on_sample_data(spark, small):
    sequences = (
        corpus_pipeline.run(spark, small).groupBy("sequence_id").sum("length").collect()
    )
    assert (
        max(size for _, size in sequences)
        <= 2048
        < sum(size for _, size in sequences) / (0.95 * len(sequences))
    )


@pytest.mark.parametrize(
    "query",
    [corpus_pipeline.run, queries.language_model_scores, queries.repeated_bytes],
    ids=lambda f: f.__name__,
)
def test_empty_table_returns_no_rows(spark, tmp_path, query):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert query(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["passages", "documents"],
)
def test_query_matches_reference_sql(spark, medium, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium}/documents.parquet").create_view("documents")
        expected = conn.sql(statement)
        result_df = query(spark, medium)
        assert result_df.columns == expected.columns and sorted(
            result_df.collect()
        ) == sorted(expected.fetchall())
