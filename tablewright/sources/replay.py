"""Utilities for splitting a stored table into batches to backfill an incremental or streaming job."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.sources import files

DEFAULT_BATCHES = 3


def split_into_batches(
    df: DataFrame, clock: Column, num_batches: int = DEFAULT_BATCHES
) -> dict[str, DataFrame]:
    """Split ``df`` into named batches of roughly equal size, ordered by the numeric time column ``clock``.

    Rows with the same time stay in the same batch. Rows with a null time go to the last batch.
    """
    probabilities = [index / num_batches for index in range(1, num_batches)]
    boundaries = df.select(clock.alias("clock")).approxQuantile(
        "clock", probabilities, 0.01
    )
    quantile_index = sum(
        ((clock > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    batch_index = F.when(clock.isNull(), num_batches - 1).otherwise(quantile_index)
    return {
        f"batch-{index + 1}": df.where(batch_index == index)
        for index in range(num_batches)
    }


def split_by_arrival(
    updates: DataFrame, num_batches: int = DEFAULT_BATCHES
) -> dict[str, DataFrame]:
    """Split an update feed into named batches ordered by ``received_at``, keeping each day in one batch."""
    return split_into_batches(
        updates, F.unix_date(F.to_date("received_at")), num_batches
    )


def deliver(
    df: DataFrame,
    inbox: str,
    file_format: str = "parquet",
    num_batches: int = DEFAULT_BATCHES,
) -> Iterator[str]:
    """Deliver ``df`` to a stream's input directory one batch at a time, yielding each batch's path.

    All rows are first written to a staging directory next to ``inbox``, so the stream never sees a partial batch.
    """
    spark = df.sparkSession
    staging_dir = f"{inbox}-waiting"
    batched_df = df.withColumn(
        "delivery", F.pmod(F.monotonically_increasing_id(), F.lit(num_batches))
    )
    batched_df.write.partitionBy("delivery").format(file_format).save(staging_dir)
    files.make_folder(spark, inbox)
    for index in range(num_batches):
        if files.exists(spark, f"{staging_dir}/delivery={index}"):
            files.move(
                spark, f"{staging_dir}/delivery={index}", f"{inbox}/delivery-{index}"
            )
        yield f"{inbox}/delivery-{index}"
