"""Deduplicate byte substrings across a corpus using a sparse suffix array with hash-based comparisons.

Equal substrings have their minimiser at the same offset, so only suffixes that start at a minimiser
need sorting, and suffixes with different minimisers can be sorted in separate tasks. Each suffix is
shuffled with enough surrounding text to cover the windows around it. Two substrings are equal if and
only if the suffixes at their minimisers match far enough both forwards and backwards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    list_column,
    find_run_bounds,
)
from lanewise.llm.minimisers import (
    TextUnits,
    WindowSearch,
    merge_covered_spans,
    find_repeated_runs,
    remove_spans,
)
from lanewise.llm.rows import unwrap_with_results
from lanewise.llm.suffix_sort import sort_suffixes
from lanewise.llm.tasks import make_text_udf


def remove_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Add ``removed`` (the maximal duplicate spans of ``text``) and ``kept`` (the remaining bytes) to ``docs``.

    A byte of the UTF-8 text is removed if it is in a run of ``length`` consecutive bytes that also starts
    earlier, either in a document with a smaller ``doc_id`` or in the same document, including overlaps.
    Substrings are matched against the original input. Spans have ``start`` and exclusive ``end`` byte
    offsets. A span may split a multibyte character, so ``kept`` is binary.

    A null text has no spans and a null ``kept``. Rows with the same id and text count as one document and get
    the same result; different texts with the same id are ordered by hash. Rows with a null id keep all their
    bytes and do not affect other rows. Other columns pass through, but existing ``removed`` and ``kept``
    columns are overwritten. Empty input returns no rows.
    """
    repeats_df = find_repeated_runs(
        docs, WindowSearch(length, _to_byte_units, _find_repeats)
    )
    schema = "removed array<struct<start: long, end: long>>, kept binary"
    dedup_udf = make_text_udf(
        docs.sparkSession, partial(_remove_repeats, length), schema
    )
    return unwrap_with_results(
        repeats_df, dedup_udf(F.col("row.text").cast("string"), "starts", "windows")
    )


def _to_byte_units(texts: pa.Array) -> TextUnits:
    content = RaggedArray.from_binary(texts)
    return TextUnits(content, content.values.tobytes())


def _find_repeats(segments: pa.RecordBatch, length: int) -> np.ndarray:
    content = RaggedArray.from_binary(segments["content"])
    group_bounds = find_run_bounds(segments["key"].to_numpy())
    anchor_offsets = segments["lead"].to_numpy().astype(np.int64)
    window_counts = segments["windows"].to_numpy()
    anchors = content.bounds[:-1] + anchor_offsets
    forward_sa = sort_suffixes(
        content.values, anchors, content.sizes - anchor_offsets, group_bounds
    )
    backward_sa = sort_suffixes(
        content.values[::-1],
        len(content.values) - anchors,
        anchor_offsets,
        group_bounds,
    )
    window_bounds = sizes_to_bounds(window_counts)
    is_duplicate = np.ones(window_bounds[-1], bool)
    for offset in range(anchor_offsets.max() + 1):
        segment_ids = np.flatnonzero(
            (offset <= anchor_offsets) & (anchor_offsets - offset < window_counts)
        )
        window_keys = (
            forward_sa.classes(length - offset)[segment_ids] * (len(segments) + 1)
            + backward_sa.classes(offset)[segment_ids]
        )
        first_segment_ids = segment_ids[np.unique(window_keys, return_index=True)[1]]
        is_duplicate[
            window_bounds[first_segment_ids]
            + anchor_offsets[first_segment_ids]
            - offset
        ] = False
    return is_duplicate


def _remove_repeats(
    length: int, texts: pa.Array, starts: pa.Array, windows: pa.Array
) -> pa.RecordBatch:
    content = RaggedArray.from_binary(texts)
    spans = merge_covered_spans(content.bounds, starts, windows, length)
    relative_spans = spans.values - content.bounds[spans.owners(), None]
    removed_spans = pa.StructArray.from_arrays(
        [relative_spans[:, 0], relative_spans[:, 1]], ["start", "end"]
    )
    deduped_bytes = pc.if_else(
        texts.is_null(), None, remove_spans(content, spans).to_binary()
    )
    return pa.record_batch(
        {"removed": list_column(removed_spans, spans.bounds), "kept": deduped_bytes}
    )
