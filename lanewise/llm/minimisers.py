"""Co-locate identical windows of a corpus by minimiser, without shuffling every window.

A window is a fixed number of consecutive units (words or bytes) of one text, and its minimiser is
the shorter run of units in it with the lowest hash. Identical windows have the same minimiser.
Consecutive windows that share a minimiser form a segment, or super-k-mer, which is shuffled as one
string to that minimiser's bucket. Hashes are only used for partitioning; within a bucket, windows
are compared exactly.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    hash_strings,
    concat_ranges,
    find_run_bounds,
    mix64,
    slice_by_size,
)
from lanewise.llm.tasks import (
    BATCH_BYTES,
    Batches,
    coalesce_batches,
    map_batches,
    map_groups,
    split_batches,
    materialize_and_cleanup,
)
from lanewise.sources.scratch import release

BUCKET_BYTES = 16 << 20
# Approximate number of distinct segments that makes a minimiser a hot key, and the maximum number of hot keys.
HOT_SEGMENTS, MAX_HOT_MINIMISERS = 4096, 1 << 20
SEGMENTS_PER_WITNESS = 256
_SEGMENT_BATCH_SIZE = 1 << 17
_WINDOW_BATCH_SIZE = 1 << 15

# ``version`` distinguishes texts that share an id, ``start`` is the position of the segment's first window in its
# text, ``windows`` is its window count, and ``lead`` is the number of units before the minimiser.
# A null ``content`` marks a known repeat.
_SEGMENT_SCHEMA = pa.schema(
    {
        "key": pa.uint64(),
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "start": pa.int32(),
        "windows": pa.int16(),
        "lead": pa.int16(),
        "content": pa.binary(),
    }
)
# Within a bucket, the low 32 bits of the key are enough to filter out most segments.
_PACKED_SCHEMA = _SEGMENT_SCHEMA.set(0, pa.field("key", pa.uint32()))
_CORPUS_ORDER = [(name, "ascending") for name in ("doc_id", "version", "start")]
_REPEAT_COLUMNS = ["doc_id", "version", "start", "windows"]


class TextUnits(NamedTuple):
    """A batch of texts split into units: an integer per unit, the units' bytes, and each unit's byte offset."""

    numbers: RaggedArray
    content: bytes
    offsets: np.ndarray | None = None

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        if self.offsets is not None:
            starts, ends = self.offsets[starts], self.offsets[ends]
        content = self.content
        return pa.array(
            [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


@dataclass(frozen=True)
class WindowSearch:
    """The window size, and the functions that split texts into units and detect repeats within a bucket.

    ``find_repeats`` receives segments sorted by key and then by corpus position. It returns one flag per
    window of each segment, in order, indicating whether an identical window occurred earlier.
    """

    window: int
    to_units: Callable[[pa.Array], TextUnits]
    find_repeats: Callable[[pa.RecordBatch, int], np.ndarray]

    def __post_init__(self) -> None:
        if not 0 < self.window <= np.iinfo(np.int16).max:
            raise ValueError("A window has from 1 to 32767 units")

    @property
    def minimiser(self) -> int:
        """The minimiser length in units: long enough to be selective, but short enough to give long segments."""
        return max(1, self.window // 5)


def find_repeated_runs(docs: DataFrame, search: WindowSearch) -> DataFrame:
    """Return each row of ``docs`` as the struct ``row``, with the ``starts`` and ``windows`` of its repeated runs.

    A window is a repeat if an identical one starts in a document with a smaller id, or earlier in the same
    document. Both arrays are null if there are no repeats. Rows with a null id are excluded from the search.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    id_columns = [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash(text).alias("version"),
    ]
    texts = docs.select(*id_columns, text.alias("text")).where(
        "doc_id IS NOT NULL AND text IS NOT NULL"
    )
    total_bytes, hot = _profile_segments(texts, search)
    buckets = max(
        math.ceil(total_bytes / BUCKET_BYTES),
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    pack = partial(_pack_segments, search, buckets, spark.sparkContext.broadcast(hot))
    parcels = map_batches(texts, pack, "bucket long, parcel binary")
    schema = "doc_id long, version int, start int, windows short"
    runs = map_groups(
        parcels, ["bucket"], partial(_find_bucket_repeats, search), schema
    )
    repeats = materialize_and_cleanup(
        runs.groupBy("doc_id", "version").agg(
            F.expr("collect_list((start, windows)) AS runs")
        ),
        "repeats",
    )
    rows = docs.select(*id_columns, F.struct("*").alias("row")).join(
        repeats, ["doc_id", "version"], "left"
    )
    return rows.selectExpr("row", "runs.start AS starts", "runs.windows AS windows")


def merge_covered_spans(
    text_starts: np.ndarray, run_starts: pa.Array, windows: pa.Array, window_size: int
) -> RaggedArray:
    """Merge each text's repeated runs into maximal ``[start, end)`` spans of units.

    The returned positions are relative to the whole batch, in which the texts begin at ``text_starts``.
    """
    runs = RaggedArray.from_lists(run_starts)
    text_indices = runs.owners()
    starts = text_starts[text_indices] + runs.values
    ends = starts + RaggedArray.from_lists(windows).values + window_size - 1
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    spans = np.column_stack([starts[is_boundary[:-1]], ends[is_boundary[1:]]])
    return RaggedArray.of_sizes(
        spans, np.bincount(text_indices[is_boundary[:-1]], minlength=len(runs))
    )


def remove_spans(texts: RaggedArray, spans: RaggedArray) -> RaggedArray:
    """Remove ``spans`` from ``texts``. The spans index ``texts.values`` and must be sorted and non-overlapping."""
    run_lengths = np.diff(spans.values.ravel(), prepend=0, append=len(texts.values))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return RaggedArray.of_sizes(
        texts.values[keep_mask],
        texts.sizes - RaggedArray(run_lengths[1::2], spans.bounds).sums(),
    )


@lru_cache(maxsize=2)
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(count, GOLDEN_GAMMA))
    return powers, powers[::-1].copy()


def _iter_minimiser_runs(
    unit_values: np.ndarray, search: WindowSearch
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of the start, minimiser position and minimiser hash of each run of windows sharing a minimiser."""
    window_size = search.window
    minimiser_size = search.minimiser
    powers, reversed_powers = _compute_hash_powers(_WINDOW_BATCH_SIZE + window_size)
    positions = np.arange(len(powers), dtype=np.uint64)
    position_mask = np.uint64(2 * _WINDOW_BATCH_SIZE - 1)
    n_candidates = window_size - minimiser_size + 1
    last_position = -1
    for offset in range(0, len(unit_values) - window_size + 1, _WINDOW_BATCH_SIZE):
        chunk = unit_values[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (
            prefix_sums[minimiser_size:] - prefix_sums[:-minimiser_size]
        ) * reversed_powers[: len(chunk) - minimiser_size + 1]
        # Pack the position into the low bits so that the sliding minimum picks the leftmost lowest hash.
        minima = (hashes & ~position_mask) | positions[: len(hashes)]
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = find_run_bounds(minima)[:-1]
        minimiser_positions = (minima[run_starts] & position_mask).astype(np.int64)
        is_new = offset + minimiser_positions != last_position
        last_position = offset + minimiser_positions[-1]
        yield offset + run_starts[is_new], offset + minimiser_positions[is_new], hashes[
            minimiser_positions[is_new]
        ]


def _extract_segments(search: WindowSearch, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        units = search.to_units(batch["text"])
        if units.numbers.sizes.max() < search.window:
            continue
        run_starts, minimiser_positions, hashes = map(
            np.concatenate, zip(*_iter_minimiser_runs(units.numbers.values, search))
        )
        # The batch was scanned as one concatenated text, so split runs at each text's first window and after its last.
        text_starts = units.numbers.bounds[:-1]
        window_limits = np.maximum(
            units.numbers.bounds[1:] - search.window + 1, text_starts
        )
        bounds = np.sort(np.concatenate([run_starts, text_starts, window_limits]))
        all_text_indices = np.searchsorted(text_starts, bounds[:-1], "right") - 1
        valid_indices = np.flatnonzero(
            (bounds[:-1] < window_limits[all_text_indices]) & (bounds[:-1] < bounds[1:])
        )
        for chunk in np.array_split(
            valid_indices, math.ceil(len(valid_indices) / _SEGMENT_BATCH_SIZE)
        ):
            starts = bounds[chunk]
            ends = bounds[chunk + 1]
            text_indices = all_text_indices[chunk]
            run_indices = np.searchsorted(run_starts, starts, "right") - 1
            id_columns = [
                batch["doc_id"].take(text_indices),
                batch["version"].take(text_indices),
            ]
            position_columns = [
                starts - text_starts[text_indices],
                ends - starts,
                minimiser_positions[run_indices] - starts,
            ]
            content = units.strings(starts, ends + search.window - 1)
            yield pa.record_batch(
                [mix64(hashes[run_indices]), *id_columns, *position_columns, content],
                schema=_SEGMENT_SCHEMA,
            )


def _profile_segments(texts: DataFrame, search: WindowSearch) -> tuple[int, np.ndarray]:
    """Return the total segment size in bytes and the sorted hot minimiser keys.

    Both only tune the shuffle and cannot affect the result. The number of distinct segments per minimiser
    is estimated from a sample: the segments whose content hash ends in zero bits.
    """
    sample_interval = SEGMENTS_PER_WITNESS

    def sample_segments(batches: Batches) -> Batches:
        for segments in _extract_segments(search, batches):
            hashes = hash_strings(segments["content"]).view(np.int64)
            is_sampled = hashes % sample_interval == 0
            keys = segments["key"].to_numpy().view(np.int64)
            yield pa.record_batch(
                {
                    "size": [segments.nbytes],
                    "keys": [keys[is_sampled]],
                    "witnesses": [hashes[is_sampled]],
                }
            )

    samples = materialize_and_cleanup(
        map_batches(
            texts, sample_segments, "size long, keys array<long>, witnesses array<long>"
        ),
        "witnesses",
    )
    total_bytes, n_samples = samples.agg(F.sum("size"), F.sum(F.size("keys"))).first()
    hot_threshold = max(
        HOT_SEGMENTS / sample_interval, (n_samples or 0) / MAX_HOT_MINIMISERS
    )
    distinct_counts = (
        samples.selectExpr("inline(arrays_zip(keys, witnesses))")
        .distinct()
        .groupBy("keys")
        .count()
    )
    hot = (
        distinct_counts.where(F.col("count") >= hot_threshold)
        .select("keys")
        .toArrow()["keys"]
        .to_numpy()
    )
    release(samples)
    return total_bytes or 0, np.sort(hot.view(np.uint64))


def _deduplicate_segments(
    segments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments into first occurrences and later duplicates. Every window of a duplicate is a repeat."""
    segments = _deduplicate_positions(segments.sort_by(_CORPUS_ORDER))
    codes = segments["content"].dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return segments.filter(is_first), segments.filter(~is_first)


def _deduplicate_positions(ordered: pa.RecordBatch) -> pa.RecordBatch:
    """Keep one segment per corpus position, so that duplicate input rows do not count as repeats of each other."""
    first_indices = find_run_bounds(
        *(ordered[name].to_numpy() for name, _ in _CORPUS_ORDER)
    )[:-1]
    return (
        ordered if len(first_indices) == len(ordered) else ordered.take(first_indices)
    )


def _mark_known_repeats(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Null the content of segments that need no comparison, and rekey them by position to avoid bucket skew."""
    position_keys = segments["doc_id"].to_numpy().view(
        np.uint64
    ) * GOLDEN_GAMMA + segments["start"].to_numpy().view(np.uint32)
    columns = [
        mix64(position_keys),
        *segments.columns[1:-1],
        pa.nulls(len(segments), pa.binary()),
    ]
    return pa.record_batch(columns, schema=_SEGMENT_SCHEMA)


def _explode_windows(search: WindowSearch, segments: pa.RecordBatch) -> pa.RecordBatch:
    """Return one segment per window, keyed by the hash of the whole window."""
    units = search.to_units(segments["content"].view(pa.string()))
    window_counts = segments["windows"].to_numpy()
    segment_indices = np.repeat(np.arange(len(segments)), window_counts)
    offsets = concat_ranges(0, window_counts)
    starts = units.numbers.bounds[segment_indices] + offsets
    content = units.strings(starts, starts + search.window)
    id_columns = [
        segments["doc_id"].take(segment_indices),
        segments["version"].take(segment_indices),
    ]
    position_columns = [
        segments["start"].to_numpy()[segment_indices] + offsets,
        np.ones_like(offsets),
        np.zeros_like(offsets),
    ]
    return pa.record_batch(
        [hash_strings(content), *id_columns, *position_columns, content],
        schema=_SEGMENT_SCHEMA,
    )


def _rebalance_segments(
    search: WindowSearch, hot: np.ndarray, batches: Batches
) -> Batches:
    """Yield segments, marking in-batch duplicates as known repeats and exploding hot-key segments to reduce skew."""
    for segments in _extract_segments(search, batches):
        segments, duplicates = _deduplicate_segments(segments)
        keys = segments["key"].to_numpy()
        is_hot = np.searchsorted(hot, keys, "right") > np.searchsorted(hot, keys)
        yield from (_mark_known_repeats(duplicates), segments.filter(~is_hot))
        hot_segments = segments.filter(is_hot)
        for chunk in slice_by_size(
            hot_segments["windows"].to_numpy(), _SEGMENT_BATCH_SIZE
        ):
            distinct_windows, duplicates = _deduplicate_segments(
                _explode_windows(search, hot_segments[chunk])
            )
            yield from (_mark_known_repeats(duplicates), distinct_windows)


def _pack_segments(
    search: WindowSearch, buckets: int, hot: Broadcast, batches: Batches
) -> Batches:
    """Partition each batch of segments by bucket and yield one compressed payload (``parcel``) per bucket."""
    compressor = zstandard.ZstdCompressor()
    for segments in coalesce_batches(
        _rebalance_segments(search, hot.value, batches), 6 * BATCH_BYTES
    ):
        keys = segments["key"].to_numpy()
        bucket_ids = ((keys >> 32) % buckets).astype(np.int64)
        order = np.argsort(bucket_ids, kind="stable")
        segments = segments.set_column(0, "key", pa.array(keys.astype(np.uint32)))
        bounds = find_run_bounds(bucket_ids[order])
        parcels = [
            _compress_segments(compressor, segments.take(order[start:end]))
            for start, end in pairwise(bounds)
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[bounds[:-1]]],
                "parcel": pa.array(parcels, pa.binary()),
            }
        )


def _compress_segments(
    compressor: zstandard.ZstdCompressor, segments: pa.RecordBatch
) -> bytes:
    """Serialize and compress a batch of segments.

    The numeric columns and the trailing text go in separate zstd blocks, as they compress better with
    their own entropy tables.
    """
    message = segments.serialize()
    content_offset = len(message) - segments["content"].total_values_length
    stream = compressor.compressobj(len(message))
    numeric_block = stream.compress(message[:content_offset]) + stream.flush(
        zstandard.COMPRESSOBJ_FLUSH_BLOCK
    )
    return numeric_block + stream.compress(message[content_offset:]) + stream.flush()


def _unpack_segments(parcels: Batches) -> Batches:
    decompressor = zstandard.ZstdDecompressor()
    for batch in parcels:
        for parcel in batch["parcel"]:
            yield pa.ipc.read_record_batch(
                pa.py_buffer(decompressor.decompress(parcel.as_buffer())),
                _PACKED_SCHEMA,
            )


def _find_bucket_repeats(search: WindowSearch, parcels: Batches) -> Batches:
    """Yield the repeated runs in one bucket, deduplicating buffered segments whenever they exceed the size limit."""
    buffered = pa.RecordBatch.from_pylist([], _PACKED_SCHEMA)
    max_bytes = 2 * BUCKET_BYTES
    for segments in coalesce_batches(_unpack_segments(parcels), BUCKET_BYTES // 2):
        yield segments.select(_REPEAT_COLUMNS).filter(segments["content"].is_null())
        buffered = pa.concat_batches([buffered, segments.drop_null()])
        if buffered.nbytes > max_bytes:
            buffered, duplicates = _deduplicate_segments(buffered)
            max_bytes = max(max_bytes, 2 * buffered.nbytes)
            yield duplicates.select(_REPEAT_COLUMNS)
    _, key_codes, key_counts = np.unique(
        buffered["key"].to_numpy(), return_inverse=True, return_counts=True
    )
    buffered = _deduplicate_positions(
        buffered.filter(key_counts[key_codes] > 1).sort_by(
            [("key", "ascending"), *_CORPUS_ORDER]
        )
    )
    bounds = find_run_bounds(buffered["key"].to_numpy())
    for chunk in slice_by_size(
        np.diff(RaggedArray.from_binary(buffered["content"]).bounds[bounds]),
        BATCH_BYTES,
    ):
        segments = buffered[bounds[chunk.start] : bounds[chunk.stop]]
        yield _extract_flagged_runs(
            segments, search.find_repeats(segments, search.window)
        )


def _extract_flagged_runs(
    segments: pa.RecordBatch, flags: np.ndarray
) -> pa.RecordBatch:
    window_flags = RaggedArray.of_sizes(flags, segments["windows"].to_numpy())
    segment_indices = window_flags.owners()
    bounds = find_run_bounds(segment_indices, flags)
    is_flagged = flags[bounds[:-1]]
    run_starts = bounds[:-1][is_flagged]
    run_lengths = np.diff(bounds)[is_flagged]
    run_segments = segments.select(_REPEAT_COLUMNS).take(segment_indices[run_starts])
    starts_in_text = (
        run_segments["start"].to_numpy()
        + run_starts
        - window_flags.bounds[segment_indices[run_starts]]
    )
    return pa.record_batch(
        [run_segments["doc_id"], run_segments["version"], starts_in_text, run_lengths],
        schema=run_segments.schema,
    )
