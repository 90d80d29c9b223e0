"""Helpers for normalising job arguments."""

from __future__ import annotations

from collections.abc import Iterable


def ensure_list(values: str | Iterable[str]) -> list[str]:
    """Return ``values`` as a list, treating a plain string as a single element."""
    return [values] if isinstance(values, str) else list(values)
