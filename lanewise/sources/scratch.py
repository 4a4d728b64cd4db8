"""Materialization of intermediate results in shared storage, so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lanewise.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_trackers: ContextVar[tuple[list[DataFrame], ...]] = ContextVar("trackers", default=())


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(
        spark, _get_shared_folder(spark), f"lanewise-{label}-{uuid4().hex}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    The result is backed by Parquet, so Spark has accurate size statistics: in a join it is broadcast
    if it is below the session's broadcast threshold, and shuffled otherwise.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    df.write.mode("append").parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _materialized[materialized_df] = folder
    for tracked_dfs in _trackers.get():
        tracked_dfs.append(materialized_df)
    return materialized_df


@contextmanager
def tracking() -> Iterator[list[DataFrame]]:
    """Track the DataFrames materialized inside the block, so that they can be released later."""
    tracked_dfs: list[DataFrame] = []
    token = _trackers.set((*_trackers.get(), tracked_dfs))
    try:
        yield tracked_dfs
    finally:
        _trackers.reset(token)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized.pop(df, None):
            files.remove_own_folder(df.sparkSession, folder)


@contextmanager
def temporary() -> Iterator[None]:
    """On exit, release all DataFrames materialized inside the block. Results must be persisted elsewhere."""
    with tracking() as tracked_dfs:
        try:
            yield
        finally:
            release(*tracked_dfs)
