"""Query a store with SQL, exposing its tables by name and the screen predicates as SQL functions."""

from __future__ import annotations

import re
import string
from dataclasses import asdict
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from kinsift.functions import vocabulary
from kinsift.functions.quoting import quoted_text
from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, Limits
from kinsift.plans import script_text
from kinsift.plans.loader import load_delivery
from kinsift.plans.maintenance import ensure_working_copy
from kinsift.session import new_session
from kinsift.sources.catalog import attach
from kinsift.sources.delivery import Delivery

SCRIPTS = resources.files("kinsift.plans") / "scripts"


def screen_functions(limits: Limits = DEFAULT_THRESHOLDS) -> dict[str, str]:
    """Return each SQL function's definition, keyed by name and in dependency order.

    Spark inlines these functions into the plan, so their predicates are pushed down to the Parquet scan.
    """
    term_lists = {
        name: terms
        for name, terms in vars(vocabulary).items()
        if isinstance(terms, tuple)
    }
    substitutions = {
        name: f"({', '.join(map(quoted_text, terms))})"
        for name, terms in term_lists.items()
    }
    substitutions |= {
        n: f"{v!r}{'D' * isinstance(v, float)}" for n, v in asdict(limits).items()
    }
    substitutions |= {
        "LOWER": f"'{string.ascii_lowercase}'",
        "UPPER": f"'{string.ascii_uppercase}'",
    }
    script = string.Template((SCRIPTS / "screen_functions.sql").read_text()).substitute(
        substitutions
    )
    return {
        re.search(r"FUNCTION (\w+)", stmt)[1]: stmt
        for stmt in script_text.split_statements(script)
    }


def get_required_functions(sql: str, limits: Limits = DEFAULT_THRESHOLDS) -> list[str]:
    """Return the ``screen_functions`` definitions that ``sql`` may call, directly or transitively."""
    required: list[str] = []
    for name, definition in reversed(screen_functions(limits).items()):
        if re.search(rf"\b{name}\s*\(", " ".join([sql, *required]), re.I):
            required.insert(0, definition)
    return required


def query_store(
    spark: SparkSession, store_dir: str, sql: str, limits: Limits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run a query in a new, isolated session initialized from the store's location alone."""
    session = new_session(spark)
    attach(session, store_dir)
    for definition in get_required_functions(sql, limits):
        session.sql(definition)
    return session.sql(sql)


def open_store_in_sql(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge a delivery into the store, then summarize its contents per family with a SQL query."""
    store = ensure_working_copy(spark, data_dir, out_dir)
    load_delivery(Delivery.from_tables(spark, data_dir), store, genotypes=True)
    return query_store(
        spark, store.folder.path, (SCRIPTS / "family_overview.sql").read_text()
    )
