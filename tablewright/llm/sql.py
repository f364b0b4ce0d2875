"""DuckDB SQL equivalents of the corpus queries whose results can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"'[^\x20\x09-\x0D]+'"
_TEXT = "coalesce(text, '')"


def _lower_ascii(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, strlen(payload) AS payload_bytes, CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(
           range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + CAST('0b' || substr(bits, 5 * n + 1, 5) AS INT)]
       ), '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM hashed
"""

WORDS_WITHOUT_EARLIER_PASSAGES = f"""
WITH listed AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words FROM documents
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM listed)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM (SELECT *, passage NOTNULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

TEXTS_WITHOUT_COMMON_LINES = rf"""
WITH lines AS (
    SELECT *, {_lower_ascii(r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')")} AS key
    FROM (
        SELECT doc_id, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
        FROM (SELECT doc_id, string_split({_TEXT}, chr(10)) AS pieces FROM documents)
    )
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS dropped
    FROM lines WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 3, least(len(words), 1))), lambda n: array_to_string(words[n + 1 : n + 4], ' ')
    )) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_lower_ascii(_TEXT)}, {_WORD}) AS words FROM documents)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(origin) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

QUALITY_VERDICTS = f"""
WITH listed AS (
    SELECT doc_id, {_TEXT} AS text, regexp_extract_all({_TEXT}, {_WORD}) AS words,
           list_filter(string_split({_TEXT}, chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM listed)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE phrase NOTNULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) s(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(regexp_extract_all(text, '[A-Z][A-Z]+')) AS n_capitals
    FROM listed LEFT JOIN repeats USING (doc_id)
)
SELECT * EXCLUDE (n_lines, n_capitals), n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 5 * n_symbols <= n_words AND 2 * n_capitals <= n_words AND 2 * n_dup_lines <= n_lines
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM measured
"""
