"""An isolated workspace for running a job on a folder of raw tables."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tablewright.scratch import new_scratch_path
from tablewright.sources.dataset import Dataset
from tablewright.sources.raw import attach_raw, read_raw
from tablewright.sources.run_folder import RunFolder


class Workspace:
    """Reads raw tables from ``data_dir`` and creates datasets and folders under the shared scratch folder."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = new_scratch_path(spark, "workspace")

    def raw(self, table: str) -> DataFrame:
        """Read a raw table."""
        return read_raw(self.spark, self.data_dir, table)

    def raw_dataset(self, *tables: str) -> Dataset:
        """Create a dataset and register the given raw tables in it."""
        return attach_raw(self.dataset("raw"), self.data_dir, *tables)

    def raw_text(self, table: str) -> str:
        """Write a raw table of lines as text files and return the output path."""
        self.raw(table).write.text(self.path(table))
        return self.path(table)

    def dataset(self, prefix: str) -> Dataset:
        """Create an empty dataset with a unique name."""
        return Dataset(self.spark, f"{prefix}_{uuid4().hex[:12]}", self.folder).create()

    def path(self, name: str) -> str:
        """Return a path inside the workspace."""
        return f"{self.folder}/{name}"

    def start_run(self) -> RunFolder:
        """Start a new run and return its output folder."""
        return RunFolder.start(self.folder)
