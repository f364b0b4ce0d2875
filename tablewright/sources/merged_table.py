"""A merge-on-read Parquet table that applies each batch of changes exactly once."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from hashlib import sha256
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.dedup import newest_by_key
from tablewright.operators.joins import semi_join, anti_join
from tablewright.schemas import as_struct, create_local_df
from tablewright.sources import files
from tablewright.sources.journal import Journal

COMMIT = "_commit"

_BUCKET = "_bucket"
_HASH_BUCKETS = 1 << 16
# A batch that touches more buckets than this uses a full table scan instead of an IN filter.
_MAX_NAMED_BUCKETS = 2000

_log = logging.getLogger(__name__)


def _keep_all(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class _Version:
    """Snapshot metadata listing the folders that make up the table as of one commit."""

    number: int = 0
    batch_id: str | None = None
    base: str | None = None
    base_bytes: int = 0
    changes: list[str] = field(default_factory=list)
    change_bytes: int = 0
    # False for legacy tables written without buckets, which require a full scan until they are rewritten.
    has_buckets: bool = False

    def parts(self) -> list[str]:
        return [] if self.base is None else [self.base, *self.changes]


@dataclass(frozen=True)
class MergedTable:
    """A keyed table stored in a folder and updated by merging batches. Supports one writer at a time.

    ``combine`` takes the existing and new rows for a set of keys and returns their new state, such as sums,
    the latest record, or no rows. Its result must be the same whether batches are combined incrementally
    or all at once. Its input includes the extra `COMMIT` column, which increases with each batch.

    A merge normally writes only the batch, and readers combine it with the affected rows. At ``max_changes``
    folders the changes are compacted into one, and the table is rewritten only when they reach ``rewrite_share``
    of its base size. Each merge commits atomically through one journal entry, so a failed merge leaves the
    table unchanged, and a previously read DataFrame keeps its snapshot.

    Rows are clustered by bucket: a hash of the key, or the integer that the SQL expression ``bucket_by`` derives
    from the key columns, such as a day. Key lookups read only the Parquet row groups of the matching buckets.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    rewrite_share: float = 0.25
    max_changes: int = 100
    bucket_by: str | None = None

    @classmethod
    def upserted(
        cls,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        clock: Sequence[str] = (COMMIT,),
    ) -> Self:
        """Return an upsert table that keeps the latest row per key by ``clock``, which defaults to commit order."""
        return cls(
            spark, folder, schema, keys, partial(newest_by_key, keys=keys, clock=clock)
        )

    @classmethod
    def appended(
        cls,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: str | None = None,
    ) -> Self:
        """Return an append-only table, which is rewritten only when it has too many change folders."""
        return cls(spark, folder, schema, keys, _keep_all, bucket_by=bucket_by)

    def read(self) -> DataFrame:
        """Read the latest snapshot, which is empty before the first merge."""
        version = self._current()
        columns = as_struct(self.schema).names
        if version.base is None:
            return create_local_df(self.spark, [], self.schema)
        if not version.changes or self.combine is _keep_all:
            return self._load(version.parts()).select(columns)
        base_df = self._load([version.base])
        changes_df = self._load(version.changes)
        merged_df = self.combine(
            self._matching(version, base_df, changes_df).unionByName(changes_df)
        )
        unchanged_df = anti_join(
            base_df, changes_df.select(*self.keys).distinct(), self.keys
        )
        return unchanged_df.select(columns).union(merged_df.select(columns))

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read rows whose key is in ``lookup_df``, which is evaluated twice. Other keys are pruned before combining."""
        version = self._current()
        if version.base is None:
            return self.read()
        matched_df = self._matching(version, self._load(version.parts()), lookup_df)
        return self.combine(matched_df).select(as_struct(self.schema).names)

    def has_merged(self, batch_id: str) -> bool:
        """Return whether the batch has already been merged, by this process or an earlier one."""
        return batch_id == self._current().batch_id or files.exists(
            self.spark, self._receipt(batch_id)
        )

    def merge(self, batch_id: str, batch_df: DataFrame) -> bool:
        """Merge a batch whose rows are already combined. Return False if the batch was previously merged."""
        if self.has_merged(batch_id):
            _log.info("Skipped batch %s, which %s already holds", batch_id, self.folder)
            return False
        previous = self._current()
        next_version = self._write_next_version(previous, batch_df)
        # The latest journal entry records only its own batch ID, so write a marker file for the previous batch first.
        if previous.batch_id is not None and not files.exists(
            self.spark, self._receipt(previous.batch_id)
        ):
            files.create_file(self.spark, self._receipt(previous.batch_id))
        self._journal().write(
            next_version.number, asdict(replace(next_version, batch_id=batch_id))
        )
        _log.info("Merged batch %s into %s", batch_id, self.folder)
        return True

    def folders_in_use(self) -> list[str]:
        """Return the current version's data folders. Older ones can be deleted once their readers have finished."""
        return [f"{self.folder}/{part}" for part in self._current().parts()]

    def _write_next_version(self, previous: _Version, batch_df: DataFrame) -> _Version:
        number = previous.number + 1
        schema = as_struct(self.schema)
        part = f"data/{number:010d}-{uuid4().hex}"
        commit = F.lit(number).cast("bigint").alias(COMMIT)
        df = (
            batch_df.select(schema.names).to(schema).select("*", commit, self._bucket())
        )

        needs_compaction = len(previous.changes) >= self.max_changes
        slows_reads = needs_compaction or self.combine is not _keep_all
        if previous.base is None or (
            slows_reads
            and previous.change_bytes >= self.rewrite_share * previous.base_bytes
        ):
            if previous.base is not None:
                df = self.combine(self._load(previous.parts()).unionByName(df))
                df = df.select(*schema.names, commit, self._bucket())
            return _Version(
                number, base=part, base_bytes=self._store(df, part), has_buckets=True
            )
        if needs_compaction:
            compacted_df = self._load(previous.changes).unionByName(df)
            return replace(
                previous,
                number=number,
                changes=[part],
                change_bytes=self._store(compacted_df, part),
            )
        change_bytes = previous.change_bytes + self._store(df, part)
        return replace(
            previous,
            number=number,
            changes=[*previous.changes, part],
            change_bytes=change_bytes,
        )

    def _bucket(self) -> Column:
        bucket = (
            F.expr(self.bucket_by)
            if self.bucket_by
            else F.pmod(F.xxhash64(*self.keys), F.lit(_HASH_BUCKETS))
        )
        return F.zeroifnull(bucket.cast("int")).alias(_BUCKET)

    def _matching(
        self, version: _Version, stored_df: DataFrame, lookup_df: DataFrame
    ) -> DataFrame:
        schema = as_struct(self.schema)
        keys_df = lookup_df.select(
            [F.col(key).cast(schema[key].dataType) for key in self.keys]
        )
        buckets = keys_df.select(self._bucket()).distinct().take(_MAX_NAMED_BUCKETS + 1)
        if len(buckets) <= _MAX_NAMED_BUCKETS and version.has_buckets:
            bucket_list = ", ".join(str(bucket) for (bucket,) in buckets) or "NULL"
            stored_df = stored_df.where(f"{_BUCKET} IN ({bucket_list})")
        return semi_join(stored_df, keys_df.distinct(), self.keys)

    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/commits")

    def _current(self) -> _Version:
        number = self._journal().last_number()
        return _Version(**self._journal().read(number)) if number else _Version()

    def _receipt(self, batch_id: str) -> str:
        return f"{self.folder}/merged/{sha256(batch_id.encode()).hexdigest()}"

    def _load(self, parts: Sequence[str]) -> DataFrame:
        paths = [f"{self.folder}/{part}" for part in parts]
        return self.spark.read.schema(
            f"{self.schema}, {COMMIT} bigint, {_BUCKET} int"
        ).parquet(*paths)

    def _store(self, rows: DataFrame, part: str) -> int:
        rows.hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET).write.parquet(
            f"{self.folder}/{part}"
        )
        return files.size_in_bytes(self.spark, f"{self.folder}/{part}")
