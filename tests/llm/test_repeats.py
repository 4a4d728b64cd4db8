"""Test passage and byte-level deduplication against a brute-force search that stores every window in a set."""

import hashlib
import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewise.llm import minimisers, queries, substring_dedup, suffix_dedup
from lanewise.llm.substring_dedup import remove_repeated_passages
from lanewise.llm.suffix_dedup import remove_repeated_bytes
from lanewise.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_corpus_with_repeats,
    get_repeat_masks,
    make_documents_df,
    generate_random_text,
    with_conflicting_columns,
    words,
)


@pytest.fixture(params=["even", "hot"])
def skew(request, monkeypatch):
    """Run once with production settings and once treating any minimiser shared by a few segments as a hot key."""
    if request.param == "hot":
        monkeypatch.setattr(minimisers, "HOT_SEGMENTS", 3)
        monkeypatch.setattr(minimisers, "SEGMENTS_PER_WITNESS", 1)


def test_passage_dedup_matches_brute_force(spark, skew):
    texts = generate_corpus_with_repeats(1)
    repeat_masks = get_repeat_masks(
        {doc_id: tuple(words(text)) for doc_id, text in texts.items()}, 20
    )
    rows = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, texts.items()))
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        mask, text = repeat_masks[row.doc_id], texts[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(mask), sum(mask))
        assert words(row.text) == [
            word for word, is_repeat in zip(words(text), mask) if not is_repeat
        ]
        assert any(mask) or row.text == text
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}


def test_byte_dedup_matches_brute_force(spark, skew):
    texts = generate_corpus_with_repeats(2)
    repeat_masks = get_repeat_masks(
        {doc_id: (text or "").encode() for doc_id, text in texts.items()}, 100
    )
    rows = remove_repeated_bytes(
        with_conflicting_columns(make_documents_df(spark, texts.items()))
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        mask = repeat_masks[row.doc_id]
        expected_bounds = np.flatnonzero(np.diff([False, *mask, False])).tolist()
        assert [bound for span in row.removed for bound in span] == expected_bounds
        expected_bytes = (
            None
            if row.text is None
            else bytes(
                byte
                for byte, is_repeat in zip(row.text.encode(), mask)
                if not is_repeat
            )
        )
        assert row.kept == expected_bytes


def test_duplicate_rows_count_as_one_document_and_null_ids_are_skipped(spark):
    text, other_text = (
        generate_random_text(random.Random(seed), 40) for seed in (3, 4)
    )
    docs_df = make_documents_df(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (2, text),
            (None, other_text),
            (2, other_text),
            (1, text),
        ],
    )
    expected = [
        (None, True),
        (None, True),
        (1, True),
        (1, True),
        (1, True),
        (2, False),
        (2, True),
    ]
    passage_results = [
        (row.doc_id, row.n_removed == 0)
        for row in remove_repeated_passages(docs_df).collect()
    ]
    byte_results = [
        (row.doc_id, not row.removed)
        for row in remove_repeated_bytes(docs_df).collect()
    ]
    assert (
        sorted(passage_results, key=str)
        == sorted(byte_results, key=str)
        == sorted(expected, key=str)
    )


def test_text_exceeding_batch_size_is_fully_searched(spark):
    text = "x" * 2_300_000 + "end"
    (row,) = (
        remove_repeated_bytes(make_documents_df(spark, [(1, text)]), 8)
        .drop("text")
        .collect()
    )
    assert row.kept == b"xend"


def test_repeated_bytes_query_on_sample_data(spark, small):
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_table(spark, small).collect()
    }
    expected = set()
    for doc_id, mask in get_repeat_masks(texts, 100).items():
        expected_bytes = bytes(
            byte for byte, is_repeat in zip(texts[doc_id], mask) if not is_repeat
        )
        num_spans = sum(is_repeat for is_repeat, _ in groupby(mask))
        expected.add(
            (
                doc_id,
                len(mask),
                sum(mask),
                num_spans,
                hashlib.sha256(expected_bytes).hexdigest(),
            )
        )
    assert set(queries.repeated_bytes(spark, small).collect()) == expected


class _EmptyHotKeysBroadcast:
    value = np.zeros(0, np.uint64)


def _find_repeats_in_single_bucket(search, texts):
    batches = [
        pa.record_batch(
            {"doc_id": [doc_id], "version": pa.array([0], pa.int32()), "text": [text]}
        )
        for doc_id, text in reversed(list(enumerate(texts)))
    ]
    packed_batches = [
        packed
        for batch in batches
        for packed in minimisers._pack_segments(
            search, 1, _EmptyHotKeysBroadcast, [batch]
        )
    ]
    runs = [
        run
        for batch in minimisers._find_bucket_repeats(search, packed_batches)
        for run in batch.to_pylist()
    ]
    return {
        (run["doc_id"], run["start"] + offset)
        for run in runs
        for offset in range(run["windows"] + search.window - 1)
    }


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("ab ", max_size=60), max_size=5),
    st.integers(1, 12),
    st.sampled_from([64, 1 << 20]),
)
def test_bucket_search_is_exact_on_small_alphabets_even_with_overflow(
    texts, window, bucket_bytes
):
    searches = {
        minimisers.WindowSearch(
            window, suffix_dedup._to_byte_units, suffix_dedup._find_repeats
        ): str.encode,
        minimisers.WindowSearch(
            window, substring_dedup._to_word_units, substring_dedup._find_repeats
        ): words,
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(minimisers, "BUCKET_BYTES", bucket_bytes)
        for search, to_units in searches.items():
            repeat_masks = get_repeat_masks(
                {doc_id: tuple(to_units(text)) for doc_id, text in enumerate(texts)},
                window,
            )
            expected = {
                (doc_id, pos)
                for doc_id, mask in repeat_masks.items()
                for pos, is_repeat in enumerate(mask)
                if is_repeat
            }
            assert _find_repeats_in_single_bucket(search, texts) == expected


def test_sorts_suffixes_and_detects_hash_collisions():
    text = bytes(random.Random(5).choices(b"\x00\x01\xff", k=300))
    starts = np.arange(len(text))
    args = (
        np.frombuffer(text, np.uint8),
        starts,
        len(text) - starts,
        np.array([0, len(text)]),
    )
    # With base 1, the hash is the sum of the bytes, so all anagrams collide.
    with pytest.raises(ValueError, match="collided"):
        sort_suffixes(*args, bases=[1])
    suffix_array, lcp_array = sort_suffixes(*args, bases=[1, 987654321])
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    for (left, right), length in zip(pairwise(suffix_array), lcp_array[1:]):
        assert (
            text[left:][:length] == text[right:][:length]
            and text[left:][: length + 1] != text[right:][: length + 1]
        )
