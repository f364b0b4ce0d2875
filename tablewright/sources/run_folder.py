"""Per-run output directory for a job's text outputs, reports and stage dumps."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.dedup import union_with_source
from tablewright.operators.grouping import count_rows
from tablewright.session import Step
from tablewright.sources import files
from tablewright.sources.text import read_lines, write_records

# A DataFrame to dump as one line per row, or a function that writes the dump to a given directory.
Stage = DataFrame | Callable[[str], None]

_STAGES = "stages"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunFolder:
    """A run's directory, ``<output folder>/output/<start time>``. Earlier runs are never overwritten.

    Stage dumps are several times the size of a job's input; ``dump_stages=False`` skips them
    but still writes the results and reports.
    """

    path: str
    dump_stages: bool = True

    @classmethod
    def start(cls, output_folder: str, *, dump_stages: bool = True) -> Self:
        """Return the folder for a new run, named after the current UTC time."""
        path = f"{output_folder.rstrip('/')}/output/{datetime.now(UTC):%Y_%m_%d_%H_%M_%S_%f}"
        _log.info("Text outputs of this run go to %s", path)
        return cls(path, dump_stages)

    def __truediv__(self, name: str) -> Self:
        return replace(self, path=f"{self.path}/{name}")

    def writing(self, name: str, df: DataFrame) -> Step:
        """Return a step that writes ``df`` as JSON Lines under ``name``."""
        return partial(write_records, df, (self / name).path)

    def dumping(self, stages: Mapping[str, Stage]) -> list[Step]:
        """Return one step per stage to dump it as text under ``stages``, or no steps if dumps are disabled."""

        def dump_stage(name: str, stage: Stage) -> None:
            write = stage if callable(stage) else partial(write_records, stage)
            write(self.dump_path(name))

        return (
            [partial(dump_stage, name, stage) for name, stage in stages.items()]
            if self.dump_stages
            else []
        )

    def dump_path(self, stage_name: str) -> str:
        """Return the dump directory for a stage."""
        return (self / _STAGES / stage_name).path

    def count_dumped_lines(self, spark: SparkSession) -> DataFrame:
        """Return the ``line_count`` of each ``stage`` dumped in this folder."""
        stage_names = files.list_visible_subfolders(spark, (self / _STAGES).path)
        lines_by_stage = {
            name: read_lines(spark, self.dump_path(name)) for name in stage_names
        }
        return union_with_source(
            {name: count_rows(df, "line_count") for name, df in lines_by_stage.items()},
            "stage",
        )
