"""Shared fragments for the DuckDB statements of each job's result, used by the tests."""

from driftwood.functions.text import ENGLISH_STOP_WORDS

STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

WS_SQL = "[ \\t\\n\\x0B\\f\\r]+"


def chain_sql(expr: str, patterns: list[str]) -> str:
    for p in patterns:
        expr = f"regexp_replace({expr}, '{p}', ' ', 'g')"
    return expr


def finish_sql(expr: str) -> str:
    return f"lower(trim(regexp_replace({expr}, '{WS_SQL}', ' ', 'g')))"


def tokens_sql(expr: str) -> str:
    """Split on single spaces, drop empty tokens and stop words."""
    return (f"list_filter(string_split(coalesce({expr}, ''), ' '), "
            f"lambda t: t <> '' AND NOT list_contains({STOP_LIST_SQL}, lower(t)))")


CLEAN_WORDS_SQL = finish_sql(chain_sql("coalesce(content, '')", ["[\\t\\n]", "<p>|</p>", "[-.,!()\"''?;]"]))
CLEAN_SENTENCES_SQL = finish_sql(chain_sql("coalesce(content, '')", ["[\\t\\n]", "<p>|</p>", "[-,!()\"''?;:]"]))
YEAR_SQL = ("CASE WHEN regexp_matches(path, '[0-9]{4}\\.txt$') "
            "THEN CAST(regexp_extract(path, '([0-9]{4})\\.txt$', 1) AS INTEGER) END")
