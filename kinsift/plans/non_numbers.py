"""Preserve non-numeric text delivered in numeric columns, such as ``0.12,0.4``.

The columns keep their numeric type and are null where the cast fails. The raw text is stored in
the ``non_numbers`` side table, which only has entries for stored rows with a failed cast. Its
``cells`` column is a ``VARIANT`` object keyed by column name, so a value can be read in plain SQL
as ``cells:max_pop_af::string``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    size,
    to_variant_object,
    variant_get,
)

from kinsift.functions.cells import MISSING
from kinsift.schema import GENES, GENES_HPO, INPUT_TABLES, NON_NUMBERS, SCORES, Table
from kinsift.sources.store import Store

NON_NUMERIC_COLUMN = "non_numbers"

# Numeric columns in which NA is the standard missing-value marker, so it is not preserved.
NULLABLE_NUMERIC_COLUMNS = (
    "max_pop_af",
    "closest_gene_dist",
    *SCORES,
    *GENES.columns,
    *GENES_HPO.columns,
)

_CELL_MAP_TYPE = "map<string, string>"


def failed_casts_sql(
    raw_exprs: Mapping[str, str], cast_exprs: Mapping[str, str]
) -> str:
    """Build SQL for a map from column name to raw text, for values that were cast to null.

    Both arguments map column names to SQL expressions.
    """

    def raw_if_failed(name: str) -> str:
        raw = (
            f"nullif({raw_exprs[name]}, '{MISSING}')"
            if name in NULLABLE_NUMERIC_COLUMNS
            else raw_exprs[name]
        )
        return f"if({cast_exprs[name]} IS NULL, {raw}, NULL)"

    keys = ", ".join(f"'{name}'" for name in raw_exprs)
    values = ", ".join(map(raw_if_failed, raw_exprs))
    map_expr = f"map_from_arrays(array({keys}), array({values}))"
    return (
        f"map_filter({map_expr}, (_, cell) -> cell IS NOT NULL) AS {NON_NUMERIC_COLUMN}"
    )


def build_side_table_rows(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Build the side table's rows from DataFrames created with ``as_written=True``."""
    failed_cast_dfs = [
        df.filter(size(NON_NUMERIC_COLUMN) > 0).select(
            lit(table.name).alias("table_name"),
            _row_key(table),
            (col("pid") if "pid" in table.columns else lit(None))
            .cast("string")
            .alias("pid"),
            NON_NUMERIC_COLUMN,
        )
        for table, df in tables.items()
    ]
    combined_df = reduce(DataFrame.union, failed_cast_dfs)
    return combined_df.withColumn("cells", to_variant_object(NON_NUMERIC_COLUMN)).drop(
        NON_NUMERIC_COLUMN
    )


def read_non_numeric_cells(store: Store) -> DataFrame:
    """Return ``table_name``, ``row_key``, ``column_name`` and ``cell_text`` per non-numeric cell."""
    cells = explode(col("cells").cast(_CELL_MAP_TYPE)).alias("column_name", "cell_text")
    return store.table(NON_NUMBERS.name).select("table_name", "row_key", cells)


def read_with_raw_text(store: Store, name: str, *columns: str) -> DataFrame:
    """Read a table, adding ``<column>_text`` with any non-numeric text for each of ``columns``."""
    df = store.table(name)
    cells_df = store.table(NON_NUMBERS.name).filter(col("table_name") == name)
    text_columns = [
        variant_get("cells", f"$.{c}", "string").alias(f"{c}_text") for c in columns
    ]
    keyed_df = df.select("*", _row_key(INPUT_TABLES[name]))
    return keyed_df.join(
        cells_df.select("row_key", *text_columns), "row_key", "left"
    ).drop("row_key")


def _row_key(table: Table) -> Column:
    """Concatenate the key columns with a tab, a safe delimiter because no value contains one."""
    return concat_ws("\t", *table.key).alias("row_key")
