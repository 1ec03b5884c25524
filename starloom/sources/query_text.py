"""Adapt user queries for Spark's JDBC reader, which wraps them in ``SELECT * FROM (...)``."""

import re
from collections.abc import Mapping
from decimal import Decimal

# Match quoted text and comments first so their contents are not tokenized as SQL.
_TOKEN_PATTERN = re.compile(
    r"""'[^']*'|"[^"]*"|\[[^\]]*\]|--[^\n]*|/\*.*?\*/|::|:(?P<parameter>[^\W\d]\w*)|\w+|[()]""",
    re.DOTALL,
)


def build_query_options(
    url: str, query: str, parameters: Mapping[str, object]
) -> dict[str, str]:
    """Build JDBC reader options for a query, substituting its ``:name`` parameters.

    SQL Server rejects CTEs and a bare ``ORDER BY`` inside a subquery. For that dialect, CTEs are
    moved to ``prepareQuery`` and ``OFFSET 0 ROWS`` is appended to make the ``ORDER BY`` valid.
    """

    def bind(token: re.Match) -> str:
        return (
            _to_sql_literal(parameters[token["parameter"]])
            if token["parameter"]
            else token[0]
        )

    query = _TOKEN_PATTERN.sub(bind, strip_trailing_semicolon(query)) + "\n"
    options = {}
    if url.startswith("jdbc:sqlserver:"):
        positions = _find_top_level_words(query)
        if "ORDER" in positions and not {"OFFSET", "TOP"} & set(positions):
            query += "OFFSET 0 ROWS"
        if positions.get("WITH", len(query)) < positions.get("SELECT", 0):
            options["prepareQuery"], query = (
                query[: positions["SELECT"]],
                query[positions["SELECT"] :],
            )
    return {**options, "query": query}


def strip_trailing_semicolon(query: str) -> str:
    """Strip surrounding whitespace and a trailing semicolon from a query."""
    return query.strip().removesuffix(";")


def _find_top_level_words(query: str) -> dict[str, int]:
    """Map each uppercased token to its first position outside parentheses."""
    depth, positions = 0, {}
    for token in _TOKEN_PATTERN.finditer(query):
        depth += (token[0] == "(") - (token[0] == ")")
        if not depth:
            positions.setdefault(token[0].upper(), token.start())
    return positions


def _to_sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, int | float | Decimal):
        return f"({+value})"
    # Backslash escaping in string literals varies between SQL dialects.
    if "\\" in str(value):
        raise ValueError("a parameter for the database cannot hold a backslash")
    return "'" + str(value).replace("'", "''") + "'"
