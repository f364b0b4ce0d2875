"""Reference DuckDB SQL that computes the expected maintenance query results from the raw tables."""

from tablewright.plans.awards.sql import NOMINATION_COUNTS, TITLED_ROLE_COUNTS
from tablewright.plans.college.sql import FORMATTED_STUDENTS, FORMATTED_TEACHERS

ALL_CLASS_ROWS = "SELECT * FROM raw_class"

ALL_STUDENT_ROWS = "SELECT * FROM current_student"

CLASS_ROW_COUNT = "SELECT count(*) AS count FROM raw_class"

CS_ROW_COUNT_TWICE = (
    "SELECT unnest([count(*), count(*)]) AS count FROM raw_class WHERE dept = 'CS'"
)

CURRENT_AND_NEW_STUDENTS = """
SELECT * FROM current_student
UNION ALL SELECT sid, fname, lname, CAST(dob AS VARCHAR), NULL, NULL FROM new_student
"""

RAW_TABLE_SUMMARIES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           CAST(coalesce(sum(len(cells) - list_count(cells)), 0) AS BIGINT) AS null_cells
    FROM (SELECT list_value(*COLUMNS(*)) AS cells FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table}))
    """ for table in ("raw_class", "current_student", "new_student"))

GROUPED_MEMBERS = f"""
SELECT 'student' AS job, sid AS group_key, fname, lname, dob, NULL AS dept, count(*) AS copies
FROM ({FORMATTED_STUDENTS}) GROUP BY ALL
UNION ALL SELECT 'teacher', tid, fname, lname, NULL, dept, count(*) FROM ({FORMATTED_TEACHERS}) GROUP BY ALL
UNION ALL SELECT 'nomination', name, NULL, NULL, NULL, NULL, count FROM ({NOMINATION_COUNTS})
UNION ALL SELECT tag, name, NULL, NULL, NULL, NULL, nominations FROM ({TITLED_ROLE_COUNTS})
"""
