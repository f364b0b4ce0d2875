"""DuckDB reference SQL that computes the award queries' expected results from the raw tables."""

from tablewright.plans.sql_terms import strip_whitespace_sql, title_case_sql

_SPLIT_LINES = f"""
SELECT line, fields[1] AS year, fields[2] AS category, fields[3] AS winner, fields[4] AS entity
FROM (SELECT line, string_split({strip_whitespace_sql("line")}, chr(9)) AS fields FROM award_lines)
"""
_FILE_AWARDS = f"SELECT year, category, winner, entity FROM ({_SPLIT_LINES}) WHERE entity IS NOT NULL"
_IS_ACTING = "(contains(category, 'ACTOR') OR contains(category, 'ACTRESS'))"
_JOIN_ROLES = (
    "JOIN (VALUES ('actor'), ('actress')) roles(tag) ON contains(category, upper(tag))"
)

ACTING_PAIRS = f"SELECT entity, 1 AS tally FROM ({_FILE_AWARDS}) WHERE {_IS_ACTING}"

ACTING_GROUPS = (
    f"SELECT entity, list(tally) AS tallies FROM ({ACTING_PAIRS}) GROUP BY entity"
)

FILE_NOMINATION_COUNTS = (
    f"SELECT entity AS name, count(*) AS count FROM ({ACTING_PAIRS}) GROUP BY entity"
)

NOMINATION_COUNTS = f"SELECT entity AS name, count(*) AS count FROM academy_award WHERE {_IS_ACTING} GROUP BY entity"

ROLE_PAIRS = f"SELECT tag, entity, 1 AS tally FROM ({_FILE_AWARDS}) {_JOIN_ROLES}"

ROLE_COUNTS = f"SELECT tag, entity AS name, count(*) AS nominations FROM ({ROLE_PAIRS}) GROUP BY ALL"

TITLED_ROLE_COUNTS = f"""
SELECT tag, name, count(*) AS nominations FROM (SELECT tag, {title_case_sql("entity")} AS name FROM ({ROLE_PAIRS}))
GROUP BY ALL
"""

LEADERBOARD = r"""
SELECT entity, count(*) AS nomination_count
FROM academy_award
WHERE regexp_full_match(
    category, 'ACT(OR|RESS) IN A (LEADING|SUPPORTING) ROLE|ACTRESS|DIRECTING \((Comedy|Dramatic) Picture\)'
)
GROUP BY entity
"""

LOADED_AND_QUARANTINED = f"""
WITH checked AS (
    SELECT *, CASE WHEN entity IS NULL THEN 'short'
                   WHEN NOT regexp_full_match(year, '[0-9]{{4}}') THEN 'bad_year'
                   WHEN lower(winner) NOT IN ('', 'true', 'false') THEN 'bad_winner' END AS reason
    FROM ({_SPLIT_LINES})
)
SELECT try_cast(year AS BIGINT) AS year, category, nullif(lower(winner), '') = 'true' AS winner, entity,
       reason, NULL AS line
FROM checked WHERE reason IS NULL
UNION ALL
SELECT NULL, NULL, NULL, NULL, reason, line FROM checked WHERE reason IS NOT NULL
"""

FILE_TABLE_DIFFERENCES = f"""
SELECT year, category, winner, entity,
       count(*) FILTER (in_file) AS file_rows, count(*) FILTER (NOT in_file) AS table_rows
FROM (
    SELECT year, category, lower(winner) AS winner, entity, true AS in_file FROM ({_FILE_AWARDS})
    UNION ALL
    SELECT concat(year), concat(category), concat(winner), concat(entity), false FROM academy_award
)
GROUP BY ALL
HAVING file_rows <> table_rows
"""

SINGLE_NOMINEES = """
SELECT year, category, unnest(names) AS nominee, CAST(generate_subscripts(names, 1) AS INTEGER) AS nominee_number
FROM (
    SELECT *, [trim(name, ' ') FOR name IN regexp_split_to_array(entity, ',| and ') IF trim(name, ' ') <> ''] AS names
    FROM academy_award
)
"""

CAREERS = f"""
WITH named AS (
    SELECT {title_case_sql("entity")} AS name, year, winner FROM academy_award WHERE entity IS NOT NULL AND {_IS_ACTING}
), runs AS (
    SELECT name, year - row_number() OVER (PARTITION BY name ORDER BY year) AS run
    FROM (SELECT DISTINCT name, year FROM named WHERE year IS NOT NULL)
), streaks AS (
    SELECT name, max(years) AS longest FROM (SELECT name, run, count(*) AS years FROM runs GROUP BY ALL) GROUP BY name
)
SELECT name, count(*) AS nominations, count(*) FILTER (winner) AS wins, min(year) AS first_year,
       max(year) AS last_year, min(year) FILTER (winner) AS first_win_year, coalesce(max(longest), 0) AS longest_streak
FROM named LEFT JOIN streaks USING (name)
GROUP BY name
"""

TOP_BY_DECADE = f"""
SELECT tag, decade, name, count(*) AS nominations,
       CAST(rank() OVER (PARTITION BY tag, decade ORDER BY count(*) DESC) AS INTEGER) AS place
FROM (
    SELECT tag, year - (year % 10 + 10) % 10 AS decade, {title_case_sql("entity")} AS name
    FROM academy_award {_JOIN_ROLES}
    WHERE year IS NOT NULL AND entity IS NOT NULL
)
GROUP BY tag, decade, name
QUALIFY place <= 10
"""

FREQUENT_NOMINEES = f"""
SELECT name AS entity, count AS nominations, CAST(sum(count) OVER () AS BIGINT) AS total
FROM ({NOMINATION_COUNTS})
WHERE name IS NOT NULL
QUALIFY nominations * 500 >= total
"""
