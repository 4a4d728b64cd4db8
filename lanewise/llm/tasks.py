"""Helpers for running NumPy code in Spark tasks on size-limited Arrow batches."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.arrays import find_run_bounds, slice_by_size
from lanewise.sources import files
from lanewise.sources.scratch import materialize, create_scratch_folder

Batches = Iterable[pa.RecordBatch]

# Maximum bytes of text a task processes at once. A longer text gets its own batch and is never split.
BATCH_BYTES = 2 << 20
# Spark ends an Arrow transfer after the row that exceeds this size. The headroom usually keeps it to two batches.
TRANSFER_BYTES = 2 * BATCH_BYTES - (1 << 18)
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LIBRARY_DIR = Path(__file__).parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _prepare_session(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless already configured, and ship the library to the executors."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, TRANSFER_BYTES)
    _ship_library(spark)


def _release_memory() -> None:
    """Release unused memory. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _LIBRARY_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_LIBRARY_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_LIBRARY_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_folder(spark, 'code')}/lanewise-tasks.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _shipped_contexts.add(sc)


def materialize_and_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and immediately remove the shuffle files used to compute it."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so neither side is ever broadcast. Use on inputs that grow with the corpus."""
    return df.hint("merge")


def split_batches(
    batches: Batches, column: str | int, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` of the given text or binary column."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def coalesce_batches(
    batches: Batches, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def preaggregate_counts(
    batches: Batches, keys: Sequence[str], target_bytes: int = 8 * BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Sum ``count`` by ``keys`` within chunks of about ``target_bytes`` to reduce the task's output rows."""
    for batch in coalesce_batches(batches, target_bytes):
        totals = (
            pa.table(batch)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.select([*keys, "count_sum"]).rename_columns(
            [*keys, "count"]
        ).to_batches()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batches."""
    _prepare_session(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Split batches by the byte size of the ``text`` column and apply ``func`` to each."""
    return map_batches(
        df, lambda batches: map(func, split_batches(batches, "text")), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each group's iterator of batches. Keys must be numeric and non-null.

    Unlike ``applyInArrow``, this sends many small groups to Python in a single transfer.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(find_run_bounds(*key_columns).tolist()):
                yield [column[start] for column in key_columns], batch.slice(
                    start, end - start
                )

    def process_groups(batches: Batches) -> Batches:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(map(itemgetter(1), group))

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        sorted_df,
        lambda batches: coalesce_batches(process_groups(batches), BATCH_BYTES // 32),
        schema,
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.RecordBatch],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct per row. ``func`` takes Arrow columns, text column first."""
    _prepare_session(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(index) for index in range(len(columns))]
        )
        return pa.concat_batches(
            [func(*chunk.columns) for chunk in split_batches([batch], 0, max_bytes)]
        ).to_struct_array()

    return F.arrow_udf(apply, schema)
