"""Keyed Parquet tables with exactly-once micro-batch updates whose cost scales with the batch.

A table is partitioned into key ranges, each with a fixed number of directories called slots. A batch
writes a range's new rows to a free slot, and readers take the latest row per key (merge-on-read). When a
range runs out of slots, the next batch that writes to it compacts them into one. Slots are reused, so the
number of directories does not grow with the number of batches.

A small commit file lists the slots in use after each batch. A batch reads only the slots in the previous
commit and never overwrites them, so replaying a batch after a restart is idempotent.
"""

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.operators.combine import join_null_safe, union_by_name
from lanewise.operators.dedupe import first_per_key
from lanewise.sources import files
from lanewise.sources.tables import replace_partitions, write_table

# Batch id for a table's initial load, which precedes the stream's batch 0.
INITIAL_LOAD_BATCH_ID = -1
# Key ranges are hashed into this many buckets, which bounds the commit file size for any key distribution.
MAX_RANGES = 4096

# Maps each range id to its slots, ordered from oldest to newest.
Slots = dict[int, list[int]]


def build_id_range_sql(id_column: str, digits: int = 7) -> str:
    """Return SQL that derives the key range of a sequential id by dropping its last ``digits`` digits."""
    return f"left(string({id_column}), length(string({id_column})) - {digits})"


class ChangeSet(NamedTuple):
    """Before and after images of the rows whose keys a batch affected."""

    before: DataFrame
    after: DataFrame


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table in ``folder`` with a DDL schema. Rows that fail the ``live`` predicate are treated as deleted.

    ``key_range`` is a SQL expression over the keys (see :func:`build_id_range_sql`); small tables can omit it.
    """

    spark: SparkSession
    folder: str
    columns: str
    keys: Sequence[str]
    live: str = "true"
    key_range: str | None = None
    slots_per_range: int = 8

    def read(
        self, before_batch: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one before the latest batch, filtered to the keys in ``keys_of`` if given."""
        slots = self._slots(before_batch)
        if keys_of is None or not slots:
            return self._newest(slots)
        keys_df = keys_of.select(*self.keys).distinct()
        return self._newest(
            {
                range_id: slots[range_id]
                for range_id in self._ranges(keys_df) & slots.keys()
            },
            keys_df,
        )

    def exists(self, before_batch: int | None = None) -> bool:
        return self._last_commit(before_batch) is not None

    def upsert(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the upserted rows."""
        slots = self._slots(batch_id)
        df = self._keep("latest", df)
        affected_ranges = self._ranges(df)
        slots_to_compact = {
            range_id: slots[range_id]
            for range_id in affected_ranges
            if len(slots.get(range_id, ())) >= self.slots_per_range
        }
        free_slots = {
            range_id: min(
                set(range(self.slots_per_range + 1)) - set(slots.get(range_id, ()))
            )
            for range_id in affected_ranges
        }
        if affected_ranges:
            unchanged_dfs = (
                [
                    join_null_safe(
                        self._newest(slots_to_compact),
                        df.select(*self.keys),
                        self.keys,
                        "anti",
                    )
                ]
                if slots_to_compact
                else []
            )
            self._fill(free_slots, union_by_name([df, *unchanged_dfs]), batch_id)
        retained_slots = {
            range_id: used_slots
            for range_id, used_slots in slots.items()
            if range_id not in slots_to_compact
        }
        self._commit(
            batch_id,
            retained_slots
            | {
                range_id: [*retained_slots.get(range_id, ()), free_slots[range_id]]
                for range_id in affected_ranges
            },
        )
        return df

    def merge(
        self, batch_id: int, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> ChangeSet:
        """Reduce ``df`` and the stored rows with matching keys to one row per key, and upsert the result."""
        before_df = self.read(batch_id, keys_of=df)
        if self.exists(batch_id):
            before_df = self._keep("before", before_df)
        return ChangeSet(
            before_df, self.upsert(batch_id, combine(union_by_name([before_df, df])))
        )

    def add(self, batch_id: int, deltas_df: DataFrame) -> DataFrame:
        """Add ``deltas_df`` to a table whose non-key columns are all sums, and return the updated rows."""
        sums = [
            F.sum(name).alias(name)
            for name in deltas_df.columns
            if name not in self.keys
        ]
        return self.merge(
            batch_id, deltas_df, lambda df: df.groupBy(*self.keys).agg(*sums)
        ).after

    def _range_sql(self) -> str:
        return f"pmod(hash({self.key_range}), {MAX_RANGES})" if self.key_range else "0"

    def _ranges(self, df: DataFrame) -> set[int]:
        return {row[0] for row in df.selectExpr(self._range_sql()).distinct().collect()}

    def _newest(self, slots: Slots, keys: DataFrame | None = None) -> DataFrame:
        """Return the current, non-deleted rows in ``slots``. Each range's oldest slot is large and is not re-sorted."""
        df = self._scan(
            [f"{range_id}-{used_slots[0]}" for range_id, used_slots in slots.items()],
            keys,
        )
        if newer_slot_names := [
            f"{range_id}-{slot}"
            for range_id, used_slots in slots.items()
            for slot in used_slots[1:]
        ]:
            changed_df = self._scan(newer_slot_names, keys)
            unchanged_df = join_null_safe(
                df, changed_df.select(*self.keys), self.keys, "anti"
            )
            df = union_by_name(
                [unchanged_df, first_per_key(changed_df, self.keys, [F.desc("_batch")])]
            )
        return df.drop("_batch").where(self.live)

    def _scan(self, slot_names: Collection[str], keys: DataFrame | None) -> DataFrame:
        reader = self.spark.read.schema(f"{self.columns}, _batch bigint")
        df = reader.parquet(*(f"{self.folder}/rows/slot={name}" for name in slot_names))
        if not slot_names:
            return df.limit(0)
        return df if keys is None else join_null_safe(df, keys, self.keys, "semi")

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table's schema and stage it until the next batch."""
        cast_exprs = [
            f"cast({field.name} AS {field.dataType.simpleString()})"
            for field in StructType.fromDDL(self.columns)
        ]
        return write_table(df.selectExpr(*cast_exprs), self.folder, name)

    def _fill(self, free_slots: dict[int, int], df: DataFrame, batch_id: int) -> None:
        slot_mapping = ",".join(
            f"{range_id}:{range_id}-{slot}" for range_id, slot in free_slots.items()
        )
        slot_expr = f"str_to_map('{slot_mapping}')[string({self._range_sql()})] AS slot"
        df = df.selectExpr("*", f"{batch_id}L AS _batch", slot_expr).hint(
            "rebalance", "slot"
        )
        replace_partitions(df, self.folder, "rows", "slot")

    def _slots(self, before_batch: int | None) -> Slots:
        commit = self._last_commit(before_batch)
        return dict(commit["slots"]) if commit else {}

    def _last_commit(self, before_batch: int | None) -> dict | None:
        """Return the latest valid commit. Two commit files alternate, so a partially written one can be skipped."""
        commits = []
        for file_index in (0, 1):
            with suppress(json.JSONDecodeError):
                commits.append(
                    json.loads(
                        files.read_text(
                            self.spark, f"{self.folder}/commit-{file_index}.json"
                        )
                        or ""
                    )
                )
        earlier_commits = [
            commit
            for commit in commits
            if before_batch is None or commit["batch"] < before_batch
        ]
        return max(earlier_commits, key=lambda commit: commit["batch"], default=None)

    def _commit(self, batch_id: int, slots: Slots) -> None:
        previous = self._last_commit(batch_id)
        commit = {
            "batch": batch_id,
            "turn": 1 - previous["turn"] if previous else 0,
            "slots": sorted(slots.items()),
        }
        files.write_text(
            self.spark,
            f"{self.folder}/commit-{commit['turn']}.json",
            json.dumps(commit),
        )


def compute_deltas(
    changes: ChangeSet,
    compute_contribution: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Return deltas for running totals: the new rows' contributions and the old rows' negated contributions."""
    retractions_df = compute_contribution(changes.before)
    retractions_df = retractions_df.withColumns(
        {name: -F.col(name) for name in retractions_df.columns if name not in keys}
    )
    return union_by_name([compute_contribution(changes.after), retractions_df])
