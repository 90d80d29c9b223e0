"""Split a SQL script into statements and translate a few SQLite idioms to Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Iterator

_QUOTED_PATTERN = r"""'(?:[^']|'')*'|"(?:[^"]|"")*"|`[^`]*`"""
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_STATEMENT_RE = re.compile(
    rf"(?:\s|{_COMMENT_PATTERN})*+(?:(?P<command>\.[^\n]*)|(?P<sql>(?:{_QUOTED_PATTERN}|{_COMMENT_PATTERN}|[^;])*+);?)",
    re.S,
)

_MISSING_VALUE_CHECK_PATTERN = (
    r"(?P<column>\b[A-Za-z_][\w.]*)\s*"
    r"""(?P<test>(?:!=|<>|==?)\s*(?P<quote>['"])(?:NA)?(?P=quote))(?!(?P=quote))"""
)


def split_statements(script: str) -> Iterator[str]:
    """Yield a script's SQL statements and single-line dot commands, with comments stripped."""
    for match in _STATEMENT_RE.finditer(script):
        if statement := (
            match["command"]
            or _replace_outside_quotes(_COMMENT_PATTERN, " ", match["sql"])
        ).strip():
            yield statement


def split_outside_brackets(sql: str, separator: str) -> list[str]:
    """Split on the regex ``separator``, ignoring matches inside quotes or parentheses."""
    parts, depth, start = [], 0, 0
    for match in re.finditer(
        rf"{_QUOTED_PATTERN}|[()]|(?P<separator>{separator})", sql, re.I
    ):
        depth += {"(": 1, ")": -1}.get(match.group(), 0)
        if match["separator"] and depth == 0:
            parts.append(sql[start : match.start()])
            start = match.end()
    return [part.strip() for part in (*parts, sql[start:])]


def translate_sqlite(sql: str) -> str:
    """Preserve SQLite semantics: case-insensitive LIKE, and comparing numbers with 'NA' or ''."""
    sql = _replace_outside_quotes(r"\bLIKE\b", "ILIKE", sql)
    return _replace_outside_quotes(
        _MISSING_VALUE_CHECK_PATTERN, r"string(\g<column>) \g<test>", sql
    )


def _replace_outside_quotes(pattern: str, replacement: str, sql: str) -> str:
    def substitute(match: re.Match) -> str:
        return match["quoted"] or match.expand(replacement)

    return re.sub(
        rf"(?P<quoted>{_QUOTED_PATTERN})|{pattern}", substitute, sql, flags=re.I | re.S
    )
