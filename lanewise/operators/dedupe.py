"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.arithmetic import ColumnOrName


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName] = ("source_row",),
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order. Null is treated as a regular key value.

    Spark plans this filter as a partial group limit before the shuffle. Each input task emits one
    row per key, so a heavily duplicated key does not overload a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .where("_position = 1")
        .drop("_position")
    )
