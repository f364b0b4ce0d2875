"""Write intermediate results to shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import TablewrightError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise TablewrightError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tablewright-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tablewright/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet and reading it back.

    This truncates the lineage, gives the planner accurate size statistics and enables column pruning.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage, preserving its partitioning and row order."""
    spark_context = df.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()
