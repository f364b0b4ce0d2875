"""Tiled pairwise comparison of group members, keeping task size bounded regardless of group size.

Each group is split into parts, and each pair of parts to compare forms a tile, so every pair of members belongs to
exactly one tile. Nearly all groups have a single part, so their members are not replicated.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import run_offsets

TileFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]

_TILE = ["low_group", "low_part", "high_group", "high_part"]


def assign_tiles(
    rows: DataFrame, group: str, part: Column, other_group: str, other_num_parts: str
) -> DataFrame:
    """Replicate each row into one tile for each of the ``other_num_parts`` parts of the group it is compared with.

    ``side`` is 0 when a part is compared with itself. Otherwise it is -1 for the lower part and 1 for the higher.
    """
    own_key = F.struct(F.col(group).alias("group"), part.cast("bigint").alias("part"))
    other_key = F.struct(
        F.col(other_group).alias("group"),
        F.col("_other_part").cast("bigint").alias("part"),
    )
    tile_cols = [
        key[field]
        for key in (F.least(own_key, other_key), F.greatest(own_key, other_key))
        for field in ("group", "part")
    ]
    side = F.when(own_key < other_key, -1).when(own_key > other_key, 1).otherwise(0)
    replicated = rows.withColumn(
        "_other_part", F.explode(F.sequence(F.lit(0), F.col(other_num_parts) - 1))
    )
    return replicated.withColumns(
        {**dict(zip(_TILE, tile_cols, strict=True)), "side": side}
    ).drop("_other_part")


def map_tiles(
    seats: DataFrame, order: list[str], function: TileFunction, schema: str
) -> DataFrame:
    """Apply ``function`` to batches of complete tiles and their offsets. Each tile's rows are sorted by ``order``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            tile_offsets = run_offsets(*(rows[name].to_numpy() for name in _TILE))[:-1]
            pending = [rows[tile_offsets[-1] :]]
            yield from function(rows[: tile_offsets[-1]], tile_offsets)
        for rows in pending:
            yield from function(rows, np.array([0, len(rows)]))

    return (
        seats.repartition(*_TILE)
        .sortWithinPartitions(*_TILE, *order)
        .mapInArrow(process_partition, schema)
    )
