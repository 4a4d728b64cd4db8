"""Deduplicate word passages across a corpus using super-k-mer partitioning."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import RaggedArray, concat_ranges
from lanewise.llm.minimisers import (
    TextUnits,
    WindowSearch,
    merge_covered_spans,
    find_repeated_runs,
    remove_spans,
)
from lanewise.llm.rows import unwrap_with_results
from lanewise.llm.tasks import make_text_udf
from lanewise.llm.words import split_words, find_word_starts


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_words`` (the original count) and ``n_removed``.

    A word and its trailing whitespace are removed if the word is in a run of ``window`` consecutive words
    that also starts earlier, either in a document with a smaller ``doc_id`` or in the same document. Windows
    are matched exactly against the original input. The remaining text keeps its formatting.

    A null text stays null and has zero words. Rows with the same id and text count as one document and get
    the same result; different texts with the same id are ordered by hash. Rows with a null id are left
    unchanged and do not affect other rows. Other columns pass through, but existing ``n_words`` and
    ``n_removed`` columns are overwritten. Empty input returns no rows.
    """
    repeats_df = find_repeated_runs(
        docs, WindowSearch(window, _to_word_units, _find_repeats)
    )
    dedup_udf = make_text_udf(
        docs.sparkSession,
        partial(_remove_repeats, window),
        "text string, n_words long, n_removed long",
    )
    return unwrap_with_results(
        repeats_df, dedup_udf(F.col("row.text").cast("string"), "starts", "windows")
    )


def _to_word_units(texts: pa.Array) -> TextUnits:
    """Split texts into words with one trailing space each, so equal word sequences are equal strings."""
    words = split_words(texts)
    delimited_words = (
        RaggedArray.from_binary(words.distinct).ended_by(ord(" ")).to_binary()
    )
    content = RaggedArray.from_binary(delimited_words.take(words.codes.values))
    return TextUnits(words.hashes(), content.values.tobytes(), content.bounds)


def _find_repeats(segments: pa.RecordBatch, window: int) -> np.ndarray:
    """Flag duplicate windows by ranking word n-grams with prefix doubling up to the window length."""
    words = split_words(segments["content"].view(pa.string())).codes
    ranks = words.values.astype(np.int64)
    prefix_length = 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        _, ranks = np.unique(
            ranks[:-step] * len(words.values) + ranks[step:], return_inverse=True
        )
        prefix_length += step
    ranks = ranks[concat_ranges(words.bounds[:-1], segments["windows"].to_numpy())]
    positions = np.arange(len(ranks))
    first_occurrence = np.full(len(words.values), len(ranks))
    np.minimum.at(first_occurrence, ranks, positions)
    return first_occurrence[ranks] < positions


def _remove_repeats(
    window: int, texts: pa.Array, starts: pa.Array, windows: pa.Array
) -> pa.RecordBatch:
    content = RaggedArray.from_binary(texts)
    word_starts = find_word_starts(content)
    spans = merge_covered_spans(word_starts.bounds, starts, windows, window)
    text_ends = content.bounds[1:][spans.owners(), None]
    byte_spans = np.minimum(
        np.append(word_starts.values, len(content.values))[spans.values], text_ends
    )
    deduped_texts = (
        remove_spans(content, RaggedArray(byte_spans, spans.bounds))
        .to_binary()
        .view(pa.string())
    )
    return pa.record_batch(
        {
            "text": pc.if_else(texts.is_null(), None, deduped_texts),
            "n_words": word_starts.sizes,
            "n_removed": RaggedArray(
                spans.values[:, 1] - spans.values[:, 0], spans.bounds
            ).sums(),
        }
    )
