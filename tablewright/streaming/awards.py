"""Streaming jobs that process incoming award files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tablewright.plans.awards.records import (
    REJECTED,
    ROLE_WORDS,
    count_per_role,
    pairs_and_rejects,
    parse_award_lines,
    role_predicates,
    with_title_case_entity,
)
from tablewright.sources.merged_table import MergedTable
from tablewright.sources.text import read_outputs
from tablewright.streaming.job import StreamJob, build_merge_writer


class NominationsByRole(StreamJob):
    """Appends each nomination to its role's text output and quarantines lines with too few fields.

    The three outputs are partitions of one sink, so each file is read once and all outputs commit together.
    """

    def writers(self) -> dict[str, DataStreamWriter]:
        records = pairs_and_rejects(self._arriving_lines(), role_predicates())
        return {
            "routed": records.writeStream.format("text")
            .partitionBy("tag")
            .option("path", self._outputs)
        }

    def result(self) -> DataFrame:
        """Return the ``tag`` and ``entity`` of all nominations processed so far."""
        return read_outputs(self.spark, self._outputs, ROLE_WORDS, "entity string")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, unmodified."""
        return read_outputs(self.spark, self._outputs, [REJECTED], "line string").drop(
            "tag"
        )

    @property
    def _outputs(self) -> str:
        return f"{self.folder}/routed"


class RoleNominationCounts(StreamJob):
    """Maintains running nomination counts per role and case-normalized name."""

    def writers(self) -> dict[str, DataStreamWriter]:
        awards = with_title_case_entity(
            parse_award_lines(self._arriving_lines()).accepted
        )
        return {"counts": build_merge_writer(count_per_role(awards), self._counts)}

    def result(self) -> DataFrame:
        """Return the ``nominations`` count per ``tag`` and ``name``."""
        return self._counts.read()

    @property
    def _counts(self) -> MergedTable:
        schema = "tag string, name string, nominations bigint"
        return MergedTable.upserted(
            self.spark, f"{self.folder}/counts", schema, ["tag", "name"]
        )
