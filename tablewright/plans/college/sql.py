"""DuckDB reference SQL that computes the expected college query results from the raw tables."""

from tablewright.plans.sql_terms import (
    parse_date_sql,
    lower_trim_sql,
    parse_integer_sql,
    title_case_sql,
)

_CURRENT_RECORDS = (
    f"SELECT sid, fname, lname, {parse_date_sql('dob')} AS dob FROM current_student"
)
_STUDENT_RECORDS = (
    f"{_CURRENT_RECORDS} UNION ALL SELECT sid, fname, lname, dob FROM new_student"
)
_LISTED_CLASSES = "(SELECT DISTINCT cno FROM raw_class WHERE cno IS NOT NULL)"
_REPAIRED_CNO = (
    f"CASE WHEN cno IN {_LISTED_CLASSES} THEN cno ELSE split_part(cno, '-', 1) END"
)
FULL_DEPT = "CASE dept WHEN 'CS' THEN 'Computer Science' WHEN 'Math' THEN 'Mathematics' ELSE dept END"
_BY_NAME_AND_DATE = "fname NULLS LAST, lname NULLS LAST, dob NULLS LAST"
_NAME_PARTS = """
if(contains(instructor, ','), string_split(instructor, ',')[2], string_split(instructor, ' ')[1]) AS first_piece,
if(contains(instructor, ','), string_split(instructor, ',')[1], string_split(instructor, ' ')[2]) AS last_piece
"""

STAGED_STUDENTS = """
SELECT sid, fname, lname, dob FROM current_student
UNION SELECT sid, fname, lname, CAST(dob AS VARCHAR) FROM new_student
"""

STAGED_TEACHERS = (
    "SELECT DISTINCT tid, instructor, dept FROM raw_class WHERE tid IS NOT NULL"
)

CLASSES = f"SELECT DISTINCT cno, cname, {parse_integer_sql('credits')} AS credits FROM raw_class WHERE cno IS NOT NULL"

TEACHES = (
    "SELECT DISTINCT tid, cno FROM raw_class WHERE tid IS NOT NULL AND cno IS NOT NULL"
)

STAGED_TAKES = "SELECT DISTINCT sid, cno, grade FROM current_student WHERE sid IS NOT NULL AND cno IS NOT NULL"

FORMATTED_STUDENTS = (
    f"SELECT sid, fname, lname, {parse_date_sql('dob')} AS dob FROM ({STAGED_STUDENTS})"
)

CLEAN_STUDENTS = f"""
SELECT * FROM ({FORMATTED_STUDENTS})
QUALIFY row_number() OVER (
    PARTITION BY sid
    ORDER BY if(fname <> '', 0, 1) + if(lname <> '', 0, 1) + if(dob IS NULL, 1, 0), {_BY_NAME_AND_DATE}
) = 1
"""

FORMATTED_TEACHERS = f"""
SELECT tid, {title_case_sql("first_piece")} AS fname, {title_case_sql("last_piece")} AS lname, {FULL_DEPT} AS dept
FROM (SELECT *, {_NAME_PARTS} FROM ({STAGED_TEACHERS}))
"""

CLEAN_TEACHERS = f"""
SELECT * FROM ({FORMATTED_TEACHERS})
QUALIFY row_number() OVER (
    PARTITION BY tid
    ORDER BY if(fname <> '', 0, 1) + if(lname <> '', 0, 1) + if(dept <> '', 0, 1),
             fname NULLS LAST, lname NULLS LAST, dept NULLS LAST
) = 1
"""

CLEAN_TAKES = f"SELECT sid, {_REPAIRED_CNO} AS cno, grade FROM ({STAGED_TAKES})"

FINAL_TABLES = f"""
SELECT table_name, sid, tid, cno, fname, lname, dob, dept, cname, credits, grade FROM (
    SELECT 'student' AS table_name, * FROM ({CLEAN_STUDENTS})
    UNION ALL BY NAME SELECT 'teacher' AS table_name, * FROM ({CLEAN_TEACHERS})
    UNION ALL BY NAME SELECT 'class' AS table_name, * FROM ({CLASSES})
    UNION ALL BY NAME SELECT 'teaches' AS table_name, * FROM ({TEACHES})
    UNION ALL BY NAME SELECT 'takes' AS table_name, * FROM ({CLEAN_TAKES})
)
"""

_KEY_CHECKS = (
    [
        f"""
    SELECT '{table}' AS table_name, 'primary key ({key})' AS key, count(*) AS row_count,
           count(*) - count(DISTINCT [{key}]) FILTER (list_count([{key}]) = len([{key}])) AS violating_rows
    FROM {table}
    """
        for table, key in [
            ("student", "sid"),
            ("teacher", "tid"),
            ("class", "cno"),
            ("teaches", "tid, cno"),
            ("takes", "sid, cno"),
        ]
    ]
    + [
        f"""
    SELECT '{table}', '{key} refers to {parent}', (SELECT count(*) FROM {table}), count(*)
    FROM {table} ANTI JOIN {parent} USING ({key})
    """
        for table, key, parent in [
            ("teaches", "tid", "teacher"),
            ("teaches", "cno", "class"),
            ("takes", "sid", "student"),
            ("takes", "cno", "class"),
        ]
    ]
)

KEY_VIOLATIONS = f"""
WITH student AS ({CLEAN_STUDENTS}), teacher AS ({CLEAN_TEACHERS}), class AS ({CLASSES}),
     teaches AS ({TEACHES}), takes AS ({CLEAN_TAKES})
{" UNION ALL ".join(_KEY_CHECKS)}
"""

DUMP_LINE_COUNTS = f"""
SELECT job, unnest(stages) AS stage, line_count FROM (
    SELECT 'student' AS job, ['input', 'formatted'] AS stages, count(*) AS line_count FROM ({STAGED_STUDENTS})
    UNION ALL SELECT 'student', ['grouped', 'deduplicated'], count(*) FROM ({CLEAN_STUDENTS})
    UNION ALL SELECT 'teacher', ['input', 'formatted'], count(*) FROM ({STAGED_TEACHERS})
    UNION ALL SELECT 'teacher', ['grouped', 'deduplicated'], count(DISTINCT tid) FROM raw_class
    UNION ALL SELECT 'takes', ['input', 'repaired'], count(*) FROM ({STAGED_TAKES})
    UNION ALL SELECT 'takes', ['classes'], count(*) FROM ({CLASSES})
)
"""

STUDENTS_AFTER_INTAKE = f"""
WITH reduced AS (
    SELECT * FROM (SELECT *, false AS is_new FROM ({_CURRENT_RECORDS}) UNION ALL SELECT *, true FROM new_student)
    WHERE sid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sid, is_new ORDER BY {_BY_NAME_AND_DATE}) = 1
)
SELECT sid, fname, lname, dob,
       CASE WHEN count(*) OVER student = 1 THEN if(is_new, 'inserted', 'kept')
            WHEN count(*) OVER (PARTITION BY sid, fname, lname, dob) = 2 THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM reduced
WINDOW student AS (PARTITION BY sid)
QUALIFY is_new = max(is_new) OVER student
"""

STUDENT_VERSIONS = f"""
WITH updates AS (
    SELECT DISTINCT sid, fname, lname, {parse_date_sql("dob")} AS dob, updated_at, update_id
    FROM student_updates WHERE sid IS NOT NULL
), changes AS (
    SELECT * FROM updates
    QUALIFY (sid, fname, lname, dob)
        IS DISTINCT FROM lag((sid, fname, lname, dob)) OVER (PARTITION BY sid ORDER BY updated_at, update_id)
)
SELECT sid, CAST(row_number() OVER student AS INTEGER) AS version_number, fname, lname, dob,
       updated_at AS valid_from, lead(updated_at) OVER student AS valid_to
FROM changes
WINDOW student AS (PARTITION BY sid ORDER BY updated_at, update_id)
"""

UPDATES_WITH_STUDENT = f"""
SELECT e.*, if(s.sid IS NULL, base.fname, s.fname) AS fname, if(s.sid IS NULL, base.lname, s.lname) AS lname,
       if(s.sid IS NULL, base.dob, {parse_date_sql("s.dob")}) AS dob
FROM enrollment_updates e
LEFT JOIN student_updates s ON e.sid = s.sid AND s.updated_at <= e.updated_at
LEFT JOIN ({CLEAN_STUDENTS}) base ON e.sid = base.sid
QUALIFY row_number() OVER (PARTITION BY e.update_id ORDER BY s.updated_at DESC, s.update_id DESC) = 1
"""

FEED_HEALTH = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, CAST(received_at AS DATE) AS received_day, count(DISTINCT update_id) AS updates,
           count(*) - updates AS repeated_deliveries,
           count(DISTINCT update_id) FILTER (received_at > updated_at + INTERVAL 24 HOURS) AS late_updates,
           max(date_sub('second', updated_at, received_at)) AS max_delay_seconds
    FROM {feed} GROUP BY received_day
    """ for feed in ("student_updates", "enrollment_updates"))

NUMBERED_TAKES = f"""
SELECT row_number() OVER (ORDER BY sid, cno, grade NULLS FIRST) AS line_number, * FROM ({STAGED_TAKES})
"""

_RAW_COLUMNS = {
    "raw_class": ("tid", "instructor", "dept", "cno", "cname", "credits"),
    "current_student": ("sid", "fname", "lname", "dob", "cno", "grade"),
    "new_student": ("sid", "fname", "lname", "dob"),
}

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(value) AS null_count, count(*) FILTER (trim(value, ' ') = '') AS blank_count,
           count(DISTINCT value) AS distinct_count, CAST(max(length(value)) AS INTEGER) AS max_length,
           coalesce(max(copies), 0) AS top_count
    FROM (SELECT {column}::VARCHAR AS value, count({column}) OVER (PARTITION BY {column}) AS copies FROM {table})
    """ for table, columns in _RAW_COLUMNS.items() for column in columns)

CHECKED_BIRTH_DATES = f"""
SELECT *, CASE WHEN raw_dob IS NULL THEN 'missing' WHEN dob IS NULL THEN 'invalid'
               WHEN contains(raw_dob, '-') THEN 'dash' ELSE 'slash' END AS status
FROM (SELECT sid, s.dob AS raw_dob, {parse_date_sql("s.dob")} AS dob FROM current_student s)
"""

INSTRUCTOR_NAMES = f"""
SELECT instructor, {title_case_sql("trim(first_piece, ' ')")} AS fname, {title_case_sql("trim(last_piece, ' ')")} AS lname,
       (fname <> '' AND lname <> '') IS NOT TRUE AS incomplete
FROM (SELECT DISTINCT instructor, {_NAME_PARTS} FROM raw_class)
"""

KEY_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{subject}' AS subject, {key} AS key_value, '{column}' AS column_name,
           count(DISTINCT {column}) AS value_count
    FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING value_count > 1
    """
    for subject, table, key, columns in [
        ("student", f"({_STUDENT_RECORDS})", "sid", ("fname", "lname", "dob")),
        ("teacher", "raw_class", "tid", ("instructor", "dept")),
        ("class", "raw_class", "cno", ("cname", "credits")),
    ]
    for column in columns
)

FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    f"""(
    WITH child(k) AS ({child_query}), parent(k) AS ({parent_query}),
         orphan AS (SELECT k FROM child ANTI JOIN parent USING (k))
    SELECT '{fk_name}' AS link, count(*) AS child_rows, count(*) - count(k) AS null_rows,
           (SELECT count(k) FROM orphan) AS orphan_rows, (SELECT count(DISTINCT k) FROM orphan) AS orphan_keys,
           (SELECT count(DISTINCT k) FROM parent ANTI JOIN child USING (k)) AS unused_parents
    FROM child
    )"""
    for fk_name, child_query, parent_query in [
        ("takes_class", "SELECT cno FROM current_student", "SELECT cno FROM raw_class"),
        (
            "update_class",
            "SELECT cno FROM enrollment_updates",
            "SELECT cno FROM raw_class",
        ),
        (
            "update_student",
            "SELECT sid FROM enrollment_updates",
            f"SELECT sid FROM ({_STUDENT_RECORDS})",
        ),
        (
            "employee_restaurant",
            "SELECT employed_at FROM employee",
            "SELECT id FROM restaurant",
        ),
    ]
)

UNKNOWN_CLASS_ENROLLMENTS = f"""
SELECT *, if(repaired_cno IN {_LISTED_CLASSES}, 'repaired', 'orphan') AS status
FROM (SELECT *, split_part(cno, '-', 1) AS repaired_cno FROM ({STAGED_TAKES}) WHERE cno NOT IN {_LISTED_CLASSES})
"""

LONGEST_CLASS_MATCHES = f"""
SELECT unknown.cno, arg_max(listed.cno, length(listed.cno)) AS matched_cno, row_count,
       coalesce(length(matched_cno) > length(split_part(unknown.cno, '-', 1)), false) AS differs
FROM (
    SELECT cno, count(*) AS row_count FROM current_student WHERE cno IS NOT NULL AND cno NOT IN {_LISTED_CLASSES} GROUP BY cno
) unknown
LEFT JOIN {_LISTED_CLASSES} listed
    ON split_part(unknown.cno, '-', 1) = split_part(listed.cno, '-', 1) AND starts_with(unknown.cno, listed.cno || '-')
GROUP BY unknown.cno, row_count
"""

DUPLICATE_ENROLLMENTS = f"""
SELECT sid, cno, count(*) AS row_count, count(DISTINCT raw_cno) AS raw_numbers, count(DISTINCT grade) AS grades
FROM (SELECT sid, cno AS raw_cno, {_REPAIRED_CNO} AS cno, grade FROM ({STAGED_TAKES}))
GROUP BY sid, cno
HAVING row_count > 1
"""

LOSSY_JOINS = f"""
WITH original AS (SELECT tid, cno, count(*) AS original_rows FROM (SELECT DISTINCT * FROM raw_class) GROUP BY ALL)
SELECT tid, cno, original_rows, count(*) AS rejoined_rows
FROM original JOIN ({STAGED_TEACHERS}) USING (tid) JOIN (SELECT DISTINCT cno, cname, credits FROM raw_class) USING (cno)
GROUP BY ALL
HAVING rejoined_rows > original_rows
"""

ROWS_BY_PROBLEM = """
SELECT 'no_student' AS tag, * FROM current_student WHERE (sid <> '') IS NOT TRUE
UNION ALL SELECT 'no_class', * FROM current_student WHERE (cno <> '') IS NOT TRUE
UNION ALL SELECT 'no_name', * FROM current_student WHERE (fname <> '' AND lname <> '') IS NOT TRUE
UNION ALL SELECT 'no_grade', * FROM current_student WHERE (grade <> '') IS NOT TRUE
UNION ALL SELECT 'complete', * FROM current_student WHERE '' NOT IN (sid, cno, fname, lname, grade)
"""

STUDENT_RECORD_LISTS = f"""
SELECT sid,
       list(struct_pack(fname, lname, dob) ORDER BY fname NULLS FIRST, lname NULLS FIRST, dob NULLS FIRST) AS records,
       count(*) AS record_count
FROM ({FORMATTED_STUDENTS})
GROUP BY sid
"""

MOST_FREQUENT_RECORDS = f"""
SELECT sid, fname, lname, dob, count(*) AS votes, CAST(sum(count(*)) OVER (PARTITION BY sid) AS BIGINT) AS total_rows
FROM ({_STUDENT_RECORDS})
WHERE sid IS NOT NULL
GROUP BY sid, fname, lname, dob
QUALIFY row_number() OVER (PARTITION BY sid ORDER BY count(*) DESC, {_BY_NAME_AND_DATE}) = 1
"""

_NORMALIZED_RECORDS = f"""
SELECT DISTINCT sid, nullif({lower_trim_sql("fname")}, '') AS fname, nullif({lower_trim_sql("lname")}, '') AS lname, dob
FROM ({_STUDENT_RECORDS})
"""

# DuckDB's levenshtein counts bytes, so check for a single-character edit at each position instead.
LIKELY_TYPOS = f"""
WITH names AS (SELECT DISTINCT dob, fname || ' ' || lname AS name FROM ({_NORMALIZED_RECORDS}))
SELECT * FROM (
    SELECT dob, a.name AS name_a, b.name AS name_b FROM names a JOIN names b USING (dob)
    WHERE a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
)
WHERE list_bool_or([
    name_a[:i] = name_b[:i]
        AND (name_a[i + 2:] = name_b[i + 2:] OR name_a[i + 1:] = name_b[i + 2:] OR name_a[i + 2:] = name_b[i + 1:])
    FOR i IN range(length(name_a) + 1)
])
"""


def _connected_components_ctes(links_query: str) -> str:
    """Build CTEs that compute connected components from a (member, link) query. The final CTE is ``grouped``."""
    return f"""
    WITH RECURSIVE links(member, link) AS ({links_query}),
    spokes AS (SELECT member, min(member) OVER (PARTITION BY link) AS hub FROM links WHERE link IS NOT NULL),
    edges(one, other) AS (SELECT member, hub FROM spokes UNION SELECT hub, member FROM spokes),
    reached(member, origin) AS (
        SELECT member, member FROM links
        UNION SELECT other, origin FROM reached JOIN edges ON member = one WHERE origin < other
    ),
    grouped AS (SELECT member, min(origin) AS least_member FROM reached GROUP BY member)
    """


_IDENTITIES = f"""
SELECT sid, CASE WHEN fname || lname IS NOT NULL AND dob <> DATE '1900-01-01' THEN (fname, lname, dob) END
FROM ({_NORMALIZED_RECORDS}) WHERE sid IS NOT NULL
"""

IDENTITY_GROUPS = f"""
{_connected_components_ctes(_IDENTITIES)}
SELECT member AS sid, least_member AS group_sid, count(*) OVER (PARTITION BY least_member) AS group_size FROM grouped
"""

CO_TEACHING_GROUPS = f"""
{_connected_components_ctes("SELECT DISTINCT tid, cno FROM raw_class WHERE tid IS NOT NULL")}
SELECT member AS tid, least_member AS group_tid, group_teachers, group_classes
FROM grouped JOIN (
    SELECT least_member, count(DISTINCT member) AS group_teachers, count(DISTINCT link) AS group_classes
    FROM grouped JOIN links USING (member) GROUP BY least_member
) USING (least_member)
"""

CLASS_CATALOG = f"""
SELECT cno, cname, credits, count(*) AS votes, CAST(sum(count(*)) OVER (PARTITION BY cno) AS BIGINT) AS sections
FROM (SELECT cno, cname, {parse_integer_sql("credits")} AS credits FROM raw_class WHERE cno IS NOT NULL)
GROUP BY cno, cname, credits
QUALIFY row_number() OVER (PARTITION BY cno ORDER BY count(*) DESC, cname NULLS LAST, credits NULLS LAST) = 1
"""

BEST_POINTS = f"""
SELECT sid, cno,
       CAST(max(instr('FDCBA', grade[1]) - 1) FILTER (regexp_full_match(grade, '[ABCDF][+-]?')) AS INTEGER) AS points
FROM ({CLEAN_TAKES}) GROUP BY sid, cno
"""

GRADE_POINT_AVERAGES = f"""
SELECT sid, count(*) AS classes,
       CAST(coalesce(sum(credits) FILTER (points IS NOT NULL), 0) AS BIGINT) AS graded_credits,
       sum(points * credits) / nullif(graded_credits, 0) AS gpa
FROM ({BEST_POINTS}) LEFT JOIN (
    SELECT cno, max(try_cast(credits AS BIGINT)) AS credits FROM raw_class
    WHERE regexp_full_match(credits, ' *[0-9]{{1,3}} *') GROUP BY cno
) USING (cno)
GROUP BY sid
"""

GRADE_DISTRIBUTIONS = f"""
SELECT cno, cno IN {_LISTED_CLASSES} AS listed, * EXCLUDE (cno) FROM (
    SELECT cno, count(sid) AS students, count(*) FILTER (points = 4) AS grade_a,
           count(*) FILTER (points = 3) AS grade_b, count(*) FILTER (points = 2) AS grade_c,
           count(*) FILTER (points = 1) AS grade_d, count(*) FILTER (points = 0) AS grade_f,
           count(sid) - count(points) AS ungraded
    FROM ({BEST_POINTS}) FULL JOIN {_LISTED_CLASSES} USING (cno)
    GROUP BY cno
)
"""

CLASS_RANKS = f"""
SELECT cno, sid, points, rank() OVER (PARTITION BY cno ORDER BY points DESC) AS class_rank,
       count(*) OVER (PARTITION BY cno) AS graded_students
FROM ({BEST_POINTS}) WHERE points IS NOT NULL
"""

TEACHER_LOADS = f"""
SELECT tid, count(cno) AS classes, CAST(coalesce(sum(students), 0) AS BIGINT) AS enrollments,
       coalesce(sum(students / teachers), 0) AS shared_enrollments
FROM (
    SELECT tid, cno, count(*) OVER (PARTITION BY cno) AS teachers FROM raw_class WHERE tid IS NOT NULL GROUP BY tid, cno
) LEFT JOIN (SELECT cno, count(DISTINCT sid) AS students FROM ({CLEAN_TAKES}) GROUP BY cno) USING (cno)
GROUP BY tid
"""

DEPARTMENT_SIZES = f"""
SELECT grouping(dept) = 1 AS is_total, dept, count(DISTINCT tid) AS teachers, count(DISTINCT cno) AS classes,
       count(DISTINCT sid) AS students
FROM (
    SELECT {FULL_DEPT} AS dept, tid, cno FROM raw_class
    UNION ALL BY NAME
    SELECT dept, sid FROM (SELECT DISTINCT {FULL_DEPT} AS dept, cno FROM raw_class) JOIN ({CLEAN_TAKES}) USING (cno)
)
GROUP BY ROLLUP (dept)
"""

CO_ENROLLED_CLASSES = f"""
WITH takes AS (
    SELECT sid, cno, count(*) OVER (PARTITION BY cno) AS students
    FROM ({CLEAN_TAKES}) WHERE cno IN {_LISTED_CLASSES} GROUP BY sid, cno
)
SELECT a.cno AS cno_a, b.cno AS cno_b, count(*) AS shared_students,
       count(*) / (a.students + b.students - count(*)) AS overlap
FROM takes a JOIN takes b ON a.sid = b.sid AND a.cno < b.cno
GROUP BY a.cno, b.cno, a.students, b.students
HAVING shared_students >= 3
"""

RESOLVED_DEPARTMENTS = f"""
SELECT tid, cno, dept, if(meanings = 1, full_name, dept) AS resolved_dept,
       CASE WHEN meanings = 1 THEN 'resolved' WHEN meanings > 1 THEN 'ambiguous' ELSE 'unknown' END AS status
FROM raw_class LEFT JOIN (
    SELECT {lower_trim_sql("spelling")} AS alias, count(DISTINCT full_name) AS meanings, min(full_name) AS full_name
    FROM dept_alias GROUP BY alias
) ON alias = {lower_trim_sql("dept")}
"""

ROSTERS = f"""
SELECT cno, cname, role, person_id, fname, lname
FROM (SELECT cno, min(cname) AS cname FROM ({CLASSES}) GROUP BY cno)
LEFT JOIN (
    SELECT cno, 'teacher' AS role, tid AS person_id, fname, lname FROM ({TEACHES}) JOIN ({CLEAN_TEACHERS}) USING (tid)
    UNION SELECT cno, 'student', sid, fname, lname FROM ({CLEAN_TAKES}) JOIN ({CLEAN_STUDENTS}) USING (sid)
) USING (cno)
"""

ROW_RECONCILIATION = f"""
WITH fed(table_name, sid, tid, cno, rest, has_key) AS (
    SELECT 'student', sid, NULL, NULL, [fname, lname, dob], true FROM current_student
    UNION ALL SELECT 'student', sid, NULL, NULL, [fname, lname, CAST(dob AS VARCHAR)], true FROM new_student
    UNION ALL SELECT 'teacher', NULL, tid, NULL, [instructor, dept], tid NOTNULL FROM raw_class
    UNION ALL SELECT 'class', NULL, NULL, cno, [cname, CAST({parse_integer_sql("credits")} AS VARCHAR)], cno NOTNULL
              FROM raw_class
    UNION ALL SELECT 'teaches', NULL, tid, cno, [], tid NOTNULL AND cno NOTNULL FROM raw_class
    UNION ALL SELECT 'takes', sid, NULL, cno, [grade], sid NOTNULL AND cno NOTNULL FROM current_student
), counted AS (
    SELECT table_name, sid, tid, cno, has_key, count(*) AS raw_rows, count(DISTINCT rest) AS records,
           if(table_name IN ('student', 'teacher'), 1, records) AS kept
    FROM fed GROUP BY table_name, sid, tid, cno, has_key
)
SELECT table_name, sid, tid, cno, raw_rows, kept AS stored_rows, raw_rows - records AS repeated_rows,
       records - kept AS superseded_rows, 0 AS dropped_rows
FROM counted WHERE has_key
UNION ALL SELECT table_name, sid, tid, cno, raw_rows, 0, 0, 0, raw_rows FROM counted WHERE NOT has_key
"""
