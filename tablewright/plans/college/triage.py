"""Route raw enrollment rows by missing field, so each data quality problem can be sent to its owner."""

from pyspark.sql import DataFrame

from tablewright.operators.custom import Record, flat_map_tagged
from tablewright.sources.text import as_record, read_outputs, write_outputs

# Maps each problem tag to its required columns. A row gets the tag if any of them is null or empty.
PROBLEMS = {
    "no_student": ("sid",),
    "no_class": ("cno",),
    "no_name": ("fname", "lname"),
    "no_grade": ("grade",),
}
COMPLETE = "complete"


def tag_problems(row: Record) -> list[tuple[str, Record]]:
    """Return one (tag, row) pair per problem found, or a single pair tagged ``complete`` if there are none."""
    problems = [
        problem
        for problem, columns in PROBLEMS.items()
        if not all(map(row.get, columns))
    ]
    return [(tag, row) for tag in problems or [COMPLETE]]


def route_by_problem(current_student: DataFrame, output_dir: str) -> DataFrame:
    """Write one output per problem and one for complete rows, then read them back with a ``tag`` column."""
    schema = current_student.schema
    tags = [*PROBLEMS, COMPLETE]
    tagged = flat_map_tagged(current_student, tag_problems, schema)
    write_outputs(tagged.select("tag", as_record(*schema.names)), output_dir, tags)
    return read_outputs(tagged.sparkSession, output_dir, tags, schema)
