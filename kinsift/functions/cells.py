"""SQL expressions for splitting tab-separated input lines into cells and casting them.

These return SQL strings instead of Columns: a variant line has 64 cells, and one ``selectExpr``
call builds their projection far faster than several hundred calls into the JVM.
"""

from __future__ import annotations

# Missing-value marker used in the source files.
MISSING = "NA"

# Spark's casts are more lenient (NaN, Infinity, 1d, hexadecimal), so cells are validated first.
NUMBER_PATTERNS = {
    "bigint": r"^ *[+-]?[0-9]+ *\z",
    "double": r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z",
}


def try_cast_numeric(cell: str, data_type: str) -> str:
    """Cast the string expression ``cell`` to bigint or double; invalid values become null.

    Most cells are NA, 0 or 1, so these take a fast path that skips the regular expression.
    """
    return f"""CASE
        WHEN {cell} = '{MISSING}' THEN NULL WHEN {cell} = '0' THEN 0 WHEN {cell} = '1' THEN 1
        WHEN {cell} RLIKE r'{NUMBER_PATTERNS[data_type]}' THEN try_cast({cell} AS {data_type})
    END"""


def split_cells(line: str) -> str:
    """Split a line on every tab, without unquoting or trimming the cells."""
    return f"split({line}, '\\t', -1)"


def first_cells(line: str, n: str | int) -> str:
    """Truncate a line to its first ``n`` cells."""
    return f"substring_index({line}, '\\t', {n})"


def has_min_cells(line: str, n: str | int) -> str:
    """Check that a line has at least ``n`` cells (``n`` >= 2) without the cost of splitting it."""
    return f"(octet_length({first_cells(line, f'{n} - 1')}) < octet_length({line}))"


def select_cell_ranges(line: str, ranges: str) -> str:
    """Project a line to ``ranges`` of adjacent cells, each ``n`` cells long and ending at ``last``."""
    range_expr = f"substring_index({first_cells(line, 'run.last')}, '\\t', -run.n)"
    return f"concat_ws('\\t', transform({ranges}, run -> {range_expr}))"


def family_scoped_id(local_id: str) -> str:
    """Prefix a family-local id with its ``pid`` to make it unique across the cohort."""
    return f"concat(pid, '_', {local_id})"


def candidate_pids(scoped_id: str) -> str:
    """List every possible ``pid`` prefix of a ``family_scoped_id``; either part may contain ``_``."""
    n_underscores = f"length({scoped_id}) - length(replace({scoped_id}, '_', ''))"
    return f"transform(sequence(1, {n_underscores}), n -> substring_index({scoped_id}, '_', n))"
