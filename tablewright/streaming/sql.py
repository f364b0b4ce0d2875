"""DuckDB reference queries that compute the streaming jobs' expected final results from the raw tables.

Jobs that produce the same rows as a batch job are checked against that job's SQL.
"""

from tablewright.plans.awards.sql import ROLE_PAIRS
from tablewright.plans.sql_terms import parse_date_sql

ROUTED_NOMINATIONS = f"SELECT tag, entity FROM ({ROLE_PAIRS})"

ORPHAN_CLASS_NUMBERS = """
SELECT cno, count(*) AS waiting_rows FROM current_student ANTI JOIN raw_class USING (cno)
WHERE cno IS NOT NULL GROUP BY cno
"""

LATEST_STUDENT_RECORDS = f"""
SELECT sid, fname, lname, {parse_date_sql("dob")} AS dob, updated_at, update_id
FROM student_updates WHERE sid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sid ORDER BY updated_at DESC, update_id DESC) = 1
"""

DAILY_ENROLLMENT_COUNTS = """
SELECT CAST(updated_at AS DATE) AS update_day, cno, count(*) FILTER (kind = 'add' AND NOT late) AS adds,
       count(*) FILTER (kind = 'drop' AND NOT late) AS drops, count(*) FILTER (late) AS late_updates
FROM (SELECT DISTINCT *, received_at > updated_at + INTERVAL 24 HOURS AS late FROM enrollment_updates)
WHERE cno IS NOT NULL AND kind IN ('add', 'drop')
GROUP BY ALL
"""

QUICK_DROPS = """
SELECT DISTINCT a.update_id AS add_id, d.update_id AS drop_id, sid, cno,
       a.updated_at AS added_at, d.updated_at AS dropped_at
FROM enrollment_updates a JOIN enrollment_updates d USING (sid, cno)
WHERE a.kind = 'add' AND d.kind = 'drop' AND d.updated_at BETWEEN a.updated_at AND a.updated_at + INTERVAL 24 HOURS
"""
