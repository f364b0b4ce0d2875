"""Sharded corpus storage, with resharding to a new shard count or sizes that minimizes data movement.

Rows are hashed into blocks, blocks are stored in files, and files make up shards. Planning needs only the block
metadata, which has a fixed number of entries per shard, or one per file if that is more.
"""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.llm.documents import select_output_columns, to_working_columns
from tablewright.llm.steps import broadcast_if_small, materialize
from tablewright.llm.transfer_plan import assign_blocks, min_cost_flow
from tablewright.operators.joins import lookup
from tablewright.schemas import create_local_df
from tablewright.sources import files

BLOCKS_PER_SHARD = 1024
FILE_BYTES = 512 << 20
ROW_OVERHEAD_BYTES = 8

# With fewer files, any change would rewrite most of a shard.
_MIN_FILES_PER_SHARD = 8
_FOLDER_COLUMNS = ("shard", "shard_file")


class Block(NamedTuple):
    """Metadata for a group of rows that is moved as a unit during resharding."""

    shard: int
    path: str
    number: int
    rows: int
    size: int


@dataclass(frozen=True)
class Shards:
    """An immutable shard layout of a corpus. Resharding creates a new layout that shares the unchanged files."""

    spark: SparkSession
    schema: StructType
    blocks: Sequence[Block]

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        n_shards: int,
        *,
        blocks_per_shard: int = BLOCKS_PER_SHARD,
    ) -> Self:
        """Hash-partition documents into ``n_shards`` shards of at least ``blocks_per_shard`` blocks, in a new folder.

        A row's ``size`` is the UTF-8 length of its text (0 for null) plus 8. Identical texts share a block and shard,
        unless together they exceed a file or half a shard, in which case they are salted by id. Every row is stored
        with all its columns, including duplicates and rows with a null id. Columns named ``size``, ``shard``,
        ``slot``, ``shard_file``, ``shard_block`` or ``block_slot`` are replaced. Empty input produces empty shards.
        """
        spark = documents.sparkSession
        size = F.zeroifnull(F.octet_length("text")).cast("bigint") + ROW_OVERHEAD_BYTES
        df = to_working_columns(documents).withColumns(
            {"size": size, "group": F.xxhash64("text")}
        )
        group_sizes = materialize(df.groupBy("group").agg(F.sum("size").alias("size")))
        total_bytes = group_sizes.agg(F.sum("size")).first()[0] or 0
        skewed_groups = materialize(
            group_sizes.where(
                F.col("size") > min(FILE_BYTES, total_bytes / n_shards / 2)
            ).toDF("group", "group_size")
        )
        df = lookup(df, broadcast_if_small(skewed_groups), ["group"])

        files_per_shard = max(
            total_bytes // n_shards // FILE_BYTES + 1, _MIN_FILES_PER_SHARD
        )
        salt = F.when(F.isnotnull("group_size"), F.col("doc_id"))
        n_blocks = n_shards * files_per_shard * -(-blocks_per_shard // files_per_shard)
        block_id = F.pmod(F.xxhash64("group", salt), F.lit(n_blocks)).cast("int")
        layout_columns = {
            "shard": block_id % n_shards,
            "shard_file": block_id % (n_shards * files_per_shard),
            "shard_block": block_id,
        }
        partitioned = df.withColumns(layout_columns).repartitionById(
            n_shards * files_per_shard, "shard_file"
        )
        slot = (
            F.row_number().over(
                Window.partitionBy(*layout_columns).orderBy("group", "doc_id")
            )
            - 1
        )
        result_columns = {
            **{name: F.col(name) for name in ("size", *layout_columns)},
            "block_slot": slot,
        }
        sharded = select_output_columns(documents, partitioned, result_columns)
        _write_files(sharded, folder)

        block_stats = (
            spark.read.schema(sharded.schema)
            .parquet(folder)
            .groupBy(*layout_columns)
            .agg(F.count("*"), F.sum("size"))
        )
        folder = files.qualified(spark, folder)
        blocks = [
            Block(shard, _file_path(folder, shard, file_id), *rest)
            for shard, file_id, *rest in block_stats.collect()
        ]
        return cls(spark, sharded.drop(*_FOLDER_COLUMNS).schema, sorted(blocks))._saved(
            folder
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load the layout that `write` or `reshard` saved in a folder."""
        layout = json.loads(files.read_file(spark, f"{folder}/_layout.json"))
        return cls(
            spark,
            StructType.fromJson(layout["schema"]),
            [Block(*block) for block in layout["blocks"]],
        )

    def sizes(self) -> np.ndarray:
        """Return the size of each shard in bytes, up to the last non-empty shard."""
        shards = np.array([block.shard for block in self.blocks], np.int64)
        return np.bincount(shards, [block.size for block in self.blocks]).astype(
            np.int64
        )

    def equal_capacities(self, n_shards: int) -> list[int]:
        """Return the smallest equal capacities that fit the corpus into ``n_shards`` shards."""
        return [-(-int(self.sizes().sum()) // n_shards)] * n_shards

    def reshard(
        self, capacities: Sequence[int], folder: str, costs: np.ndarray | None = None
    ) -> Self:
        """Reshard into a new folder, one shard per capacity in bytes. A shard may overflow by less than one block.

        Transfers are planned as a minimum-cost flow. Each byte costs 0 to keep in place and 1 to move, unless
        overridden by ``costs[old, new]``. Only files that lose a block are read and rewritten, without a shuffle.
        """
        old_sizes = self.sizes()
        costs = (
            1 - np.eye(len(old_sizes), len(capacities))
            if costs is None
            else costs[: len(old_sizes)]
        )
        flow = min_cost_flow(old_sizes, np.array(capacities, np.int64), costs)
        shards, sizes = (
            np.array([(block.shard, block.size) for block in self.blocks], np.int64)
            .reshape(-1, 2)
            .T
        )
        plan = list(
            zip(self.blocks, assign_blocks(shards, sizes, flow).tolist(), strict=True)
        )

        affected_paths = sorted(
            {block.path for block, shard in plan if shard != block.shard}
        )
        file_ids = {path: file_id for file_id, path in enumerate(affected_paths)}
        assignments = [
            (block.number, shard, file_ids[block.path])
            for block, shard in plan
            if block.path in file_ids
        ]
        _write_files(
            self._read_with(affected_paths, assignments, "shard int, shard_file int"),
            folder,
        )

        folder = files.qualified(self.spark, folder)
        blocks = [
            (
                block._replace(
                    shard=shard, path=_file_path(folder, shard, file_ids[block.path])
                )
                if block.path in file_ids
                else block
            )
            for block, shard in plan
        ]
        return type(self)(self.spark, self.schema, sorted(blocks))._saved(folder)

    def read(self, shard: int | None = None) -> DataFrame:
        """Read one shard or all shards, with each row's ``size``, ``shard`` and zero-based ``slot`` in that shard."""
        selected_blocks = [
            block for block in self.blocks if shard in (None, block.shard)
        ]
        row_counts: Counter[int] = Counter()
        block_offsets = []
        for block in selected_blocks:
            block_offsets.append((block.number, block.shard, row_counts[block.shard]))
            row_counts[block.shard] += block.rows
        df = self._read_with(
            sorted({block.path for block in selected_blocks}),
            block_offsets,
            "shard int, slot bigint",
        )
        return df.withColumn("slot", F.col("slot") + F.col("block_slot")).drop(
            "shard_block", "block_slot"
        )

    def _read_with(
        self, paths: Sequence[str], block_metadata: Iterable[tuple], columns_ddl: str
    ) -> DataFrame:
        """Read the given files and broadcast-join per-block metadata columns on the block number."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        df = (
            reader.parquet(*paths)
            if paths
            else create_local_df(self.spark, [], self.schema)
        )
        metadata_df = create_local_df(
            self.spark, block_metadata, f"shard_block int, {columns_ddl}"
        )
        return df.drop(*metadata_df.columns[1:]).join(
            F.broadcast(metadata_df), "shard_block"
        )

    def _saved(self, folder: str) -> Self:
        layout = {"schema": self.schema.jsonValue(), "blocks": self.blocks}
        files.create_file(self.spark, f"{folder}/_layout.json", json.dumps(layout))
        return self


def _write_files(df: DataFrame, folder: str) -> None:
    df.write.parquet(folder, partitionBy=list(_FOLDER_COLUMNS), compression="zstd")


def _file_path(folder: str, shard: int, file_id: int) -> str:
    return f"{folder}/shard={shard}/shard_file={file_id}"
