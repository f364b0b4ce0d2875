"""DuckDB equivalents of the library's column functions, used in the reference SQL that validates results."""


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses an M/D/YYYY or YYYY-M-D date, yielding null for invalid input."""
    date_pattern = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{date_pattern}') AND NOT contains({expr}, '0000') "
        f"THEN CAST(try_strptime({expr}, ['%m/%d/%Y', '%Y-%m-%d']) AS DATE) END"
    )


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses an optionally signed integer, yielding null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS BIGINT) END"


def title_case_sql(expr: str) -> str:
    """Return SQL that converts each sequence of cased letters to title case."""
    token_pattern = r"[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+"
    title_cased_tokens = f"list_transform(regexp_extract_all({expr}, '{token_pattern}'), lambda run: upper(run[1]) || lower(run[2:]))"
    return f"CASE WHEN {expr} = '' THEN '' ELSE array_to_string({title_cased_tokens}, '') END"


def lower_trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces and lowercases the result."""
    return f"lower(trim({expr}, ' '))"


def strip_whitespace_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({expr}, '^{whitespace_pattern}+|{whitespace_pattern}+$', '', 'g')"
