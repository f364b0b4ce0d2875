"""Store a corpus as a single stream of token ids, split into bit-packed files, with a document index."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import packed_ids, task_files
from tablewright.llm.arrays import binary_array, lengths_to_offsets, chunks, run_offsets
from tablewright.llm.documents import KEY, select_keyed_texts
from tablewright.llm.tokenizing import Encoder
from tablewright.schemas import create_local_df
from tablewright.session import temporary_settings
from tablewright.sources import files

PART_BYTES = 64 << 20

_INDEX_SCHEMA = "doc_id bigint, part bigint, offset bigint, n_tokens bigint"
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A directory of ``part-N.ids`` files (see `packed_ids`), a Parquet ``index`` and a manifest, written last."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        encoder: Encoder,
        *,
        part_bytes: int = PART_BYTES,
    ) -> Self:
        """Tokenize all documents and write them to a new directory in ascending ``doc_id`` order.

        Texts are range-partitioned by id in a single shuffle, with about ``part_bytes`` of text per partition and at
        least one partition per core. Each partition is written to one file.

        Null text is treated as empty and produces only the end-of-document token. Null ids sort first, rows with the
        same id are ordered by text hash, and duplicate rows are preserved. Other columns are ignored. Empty input
        produces an empty store.
        """
        spark = documents.sparkSession
        if files.exists(spark, folder):
            raise FileExistsError(folder)
        files.make_folder(spark, folder)
        folder = files.qualified(spark, folder)
        bit_width = max(encoder.largest_id.bit_length(), 1)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoded = encoder.encode(batches)
            if (first := next(encoded, None)) is None:
                return
            partition_id = TaskContext.get().partitionId()
            with task_files.creating(_part_path(folder, partition_id)) as stream:
                writer = packed_ids.Writer(stream, bit_width)
                for batch, token_ids, offsets in chain([first], encoded):
                    locations = {
                        "part": np.full(len(batch), partition_id),
                        "offset": writer.count + offsets[:-1],
                    }
                    writer.append(token_ids)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"],
                            **locations,
                            "n_tokens": np.diff(offsets),
                        }
                    )
                writer.finish()

        text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_partitions = max(
            text_bytes // part_bytes + 1, spark.sparkContext.defaultParallelism
        )
        sorted_texts = (
            select_keyed_texts(documents)
            .repartitionByRange(num_partitions, *KEY)
            .sortWithinPartitions(*KEY)
        )
        # Keep Arrow batches small, since each task already holds its sorted partition and a tokenizer in memory.
        with temporary_settings(
            spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
        ):
            sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
                f"{folder}/index"
            )
        store = cls(spark, folder)
        ids_per_part = sorted(
            store._stored_index().groupBy("part").sum("n_tokens").collect()
        )
        manifest = {
            "bits_per_id": bit_width,
            "end_id": encoder.end_id,
            "ids_per_part": ids_per_part,
        }
        files.create_file(spark, f"{folder}/manifest.json", json.dumps(manifest))
        return store

    def index(self) -> DataFrame:
        """Return each document's file (``part``), ``offset`` in that file, ``n_tokens`` and global ``start``."""
        token_counts = dict(
            json.loads(files.read_file(self.spark, f"{self.folder}/manifest.json"))[
                "ids_per_part"
            ]
        )
        part_starts = zip(
            token_counts, accumulate(token_counts.values(), initial=0), strict=False
        )
        # Small enough to broadcast: one row per file.
        parts = F.broadcast(
            create_local_df(self.spark, part_starts, "part bigint, first bigint")
        )
        index = self._stored_index()
        return index.join(parts, "part").select(
            *index.columns, (F.col("first") + F.col("offset")).alias("start")
        )

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the `index` rows, optionally filtered, with their token ``ids`` as little-endian uint32 bytes."""
        folder = files.qualified(self.spark, self.folder)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in pairwise(run_offsets(batch["part"].to_numpy())):
                    with task_files.open_seekable(
                        _part_path(folder, batch["part"][start].as_py())
                    ) as stream:
                        yield from _with_ids(
                            batch[start:end], packed_ids.Reader(stream)
                        )

        filtered_index = self.index() if where is None else self.index().where(where)
        return filtered_index.mapInArrow(
            read_partition, f"{_INDEX_SCHEMA}, start bigint, ids binary"
        )

    def _stored_index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")


def _part_path(folder: str, partition_id: int) -> str:
    return f"{folder}/part-{partition_id:06d}.ids"


def _with_ids(
    batch: pa.RecordBatch, reader: packed_ids.Reader
) -> Iterator[pa.RecordBatch]:
    """Append token ids to the index rows of a single file, coalescing reads of contiguous documents."""
    offsets = batch["offset"].to_numpy()
    token_counts = batch["n_tokens"].to_numpy()
    for start, end in pairwise(
        run_offsets(offsets - lengths_to_offsets(token_counts)[:-1])
    ):
        for chunk in chunks(token_counts[start:end], _IDS_PER_READ):
            doc_offsets = lengths_to_offsets(token_counts[start:end][chunk])
            token_ids = reader.read(
                int(offsets[start + chunk.start]), int(doc_offsets[-1])
            )
            yield batch[start:end][chunk].append_column(
                "ids", binary_array(token_ids, doc_offsets)
            )
