"""Convert sparse matrix entries to Spark ML vectors without a row-wise Python UDF."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, when
from pyspark.sql.types import StructField, StructType

from kinsift.sources.filesystem import read_parquet
from kinsift.sources.scratch import save


def build_sparse_vectors(entries: DataFrame, row_col: str, size: int) -> DataFrame:
    """Build a ``features`` vector per ``row_col`` from up to ``size`` entries (``slot``, ``value``).

    The vectors are written as structs in Spark ML's storage format and read back as ``VectorUDT``.
    Entries with a null ``slot`` are placeholders that only ensure their row appears in the output.
    """
    entry = when(col("slot").isNotNull(), struct("slot", "value"))
    grouped = entries.groupBy(row_col).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    serialized = grouped.selectExpr(
        row_col,
        f"struct(0Y AS type, {size} AS size, entries.slot AS indices, entries.value AS values)"
        " AS features",
    )
    schema = StructType(
        [serialized.schema[row_col], StructField("features", VectorUDT())]
    )
    return read_parquet(entries.sparkSession, schema, save(serialized).folder.path)
