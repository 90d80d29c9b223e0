"""Quoting and escaping of identifiers and string literals for Spark SQL."""

from __future__ import annotations


def quoted_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted_text(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
