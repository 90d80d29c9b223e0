"""Fisher's exact test over a DataFrame of 2x2 contingency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinsift.functions.statistics import log_choose

MIN_P_VALUE = 1e-300

# By Hoeffding's bound, a count this many times sqrt(draws) from its mean has a probability below
# exp(-800), which underflows to zero as a double. Omitting such terms doesn't change the sum.
_TAIL_CUTOFF = 20


def with_upper_tail_p_value(
    tables: DataFrame, hits: str, other_hits: str, size: str, other_size: str
) -> DataFrame:
    """Add ``p_value``, the probability of at least ``hits`` in a group of ``size``.

    Each row is exploded into its hypergeometric tail terms, which are then summed by grouping on
    all input columns. Input rows must therefore be distinct.
    """
    draws = f"({hits} + {other_hits})"
    total = f"({size} + {other_size})"
    mean = f"double({draws}) * {size} / {total}"
    max_deviation = f"{_TAIL_CUTOFF} * sqrt({draws})"
    min_k = f"greatest({hits}, floor({mean} - {max_deviation}))"
    max_k = f"greatest({min_k}, least({draws}, {size}, ceil({mean} + {max_deviation})))"
    terms = tables.selectExpr(
        "*",
        f"{log_choose(total, draws)} AS _all_ways",
        f"explode(sequence({min_k}, {max_k})) AS _k",
    )
    log_numerator = (
        f"{log_choose(size, '_k')} + {log_choose(other_size, f'{draws} - _k')}"
    )
    tail_sums = terms.groupBy(*tables.columns).agg(
        expr(f"sum(exp({log_numerator} - _all_ways))").alias("_p")
    )
    return tail_sums.selectExpr(
        *tables.columns, f"if(_p < {MIN_P_VALUE}, 0, least(_p, 1)) AS p_value"
    )
