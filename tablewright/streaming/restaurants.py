"""Streaming jobs that process incoming employee rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.numbers import MEAN_TYPE, exact_mean
from tablewright.sources.merged_table import MergedTable
from tablewright.streaming.job import StreamJob, build_merge_writer


class AverageSalary(StreamJob):
    """Maintains each employer's exact average salary. The state is one sum and one count per employer."""

    def writers(self) -> dict[str, DataStreamWriter]:
        avg_salary = exact_mean(F.sum("salary"), F.count("salary"))
        by_employer = self._arriving_rows("employee").groupBy("employed_at")
        salary_stats = by_employer.agg(
            F.count("salary").alias("salaries"), avg_salary.alias("avg_salary")
        )
        return {"means": build_merge_writer(salary_stats, self._means)}

    def result(self) -> DataFrame:
        """Return the salary count (``salaries``) and average salary per employer."""
        return self._means.read()

    @property
    def _means(self) -> MergedTable:
        schema = f"employed_at bigint, salaries bigint, avg_salary {MEAN_TYPE}"
        return MergedTable.upserted(
            self.spark, f"{self.folder}/means", schema, ["employed_at"]
        )
