"""Run an analyst's SQL script against a store and persist the tables and exports it produces.

Spark SQL parses and runs every query. This module only dispatches statements by their leading
keywords, so that ``CREATE TABLE ... AS``, ``INSERT``, ``UPDATE``, ``DELETE`` and ``DROP`` apply to
the store, and the dot commands ``.output``, ``.mode`` and ``.headers`` configure its exports.

A join without an equi-join condition, such as ``ON id = v1 OR id = v2``, requires a Cartesian
product and is rejected. The ``pair_members`` view has one row per pair ``var_dbid`` and
``member_id``, so any pairs table can be joined to its records using only equi-joins.

Scripts can call the screen predicates by name, such as ``is_rare(max_pop_af, cohort_af)``, and
the table functions ``pairs_by_member()`` and ``members_of(v1, v2)``: see ``screen_functions.sql``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from functools import partial
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, struct

from kinsift.functions.vocabulary import DEFAULT_THRESHOLDS, Limits
from kinsift.inspection import has_cartesian_join
from kinsift.operators.pairs import explode_member_ids
from kinsift.plans import script_text
from kinsift.plans.sql_access import SCRIPTS, get_required_functions
from kinsift.session import new_session
from kinsift.sources.filesystem import Folder
from kinsift.sources.scratch import create_scratch_folder
from kinsift.sources.sinks import write_delimited
from kinsift.sources.store import Store, TableExistsError, Update, WriteResult

EXAMPLE_SCRIPT = SCRIPTS / "loss_of_function_workup.sql"
DAMAGING_PAIRS_SCRIPT = SCRIPTS / "damaging_pairs.sql"
SPLICE_PAIRS_SCRIPT = SCRIPTS / "splice_coding_pairs.sql"

# Map the store's column and table names to those used by scripts written for SQLite.
SQLITE_COLUMNS = {
    "start_pos": "start",
    "end_pos": "end",
    "ref_allele": "ref",
    "alt_allele": "alt",
}
SQLITE_TABLES = {"families": "family"}

PAIR_MEMBERS = "pair_members"

_SEPARATORS = {"tabs": "\t", "csv": ",", "list": "|"}

# Tuning, index and transaction statements are no-ops: the whole script is committed atomically.
_NO_OP_PATTERN = (
    r"(?:\.timer|\.echo|PRAGMA|BEGIN|END|COMMIT|ANALYZE|VACUUM"
    r"|(?:CREATE(?:\s+UNIQUE)?|DROP)\s+INDEX)\b.*"
)


class CartesianJoinError(ValueError):
    """Raised when a query would require a Cartesian product of two tables."""


def run_report_script(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    script_path: str | None = None,
    sqlite: bool = False,
    allow_all_pairs: bool = False,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run a SQL script (a bundled example by default) and list the tables and exports it produced.

    The script can read tables from both ``data_dir`` and ``out_dir``, so it can build on an earlier
    run, but it only writes to ``out_dir``. Set ``sqlite`` for scripts written for SQLite; even then
    ``5 / 2`` is 2.5, and ``5 div 2`` is 2. ``allow_all_pairs`` disables the Cartesian join check.
    """
    script = _read_script(spark, script_path, EXAMPLE_SCRIPT)
    out_dir = out_dir or create_scratch_folder(spark).path
    outputs = run_script(
        spark, script, data_dir, out_dir, limits, sqlite, allow_all_pairs
    )
    summary_rows = [
        {"name": name, "kind": kind, "n_rows": n} for (name, kind), n in outputs.items()
    ]
    schema = pa.schema({"name": pa.string(), "kind": pa.string(), "n_rows": pa.int64()})
    return spark.createDataFrame(pa.Table.from_pylist(summary_rows, schema))


def scripted_pair_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    script_path: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run a screen defined by a SQL script, by default for pairs of any two damaging variants.

    Returns the last table that the script creates.
    """
    script = _read_script(spark, script_path, DAMAGING_PAIRS_SCRIPT)
    return _run_and_read_last_table(spark, script, data_dir, out_dir, limits)


def scripted_splice_pair_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Limits = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Report pairs of a splice-disrupting variant and a coding variant using the bundled script."""
    return _run_and_read_last_table(
        spark, SPLICE_PAIRS_SCRIPT.read_text(), data_dir, out_dir, limits
    )


def run_script(
    spark: SparkSession,
    script: str,
    data_dir: str,
    out_dir: str,
    limits: Limits = DEFAULT_THRESHOLDS,
    sqlite: bool = False,
    allow_all_pairs: bool = False,
) -> dict[tuple[str, str], int]:
    """Run SQL script text in an isolated session and return each output's row count, in creation order."""
    session = new_session(spark)
    functions = get_required_functions(script, limits)
    source = Store(session, data_dir)
    with Store(session, out_dir).update() as update:
        referenced_tables = [
            name
            for name in source.table_names()
            if _references_table([script, *functions], name)
        ]
        imported_tables = [name for name in referenced_tables if not update.has(name)]
        update.adopt(source, imported_tables)
        outputs = _ScriptRunner(update, sqlite, allow_all_pairs).run(script, functions)
        # Drop imported tables that were only read, or later scripts would see a stale snapshot.
        for name in imported_tables:
            if update.has(name) and (name, "table") not in outputs:
                update.drop(name)
    return outputs


def _read_script(
    spark: SparkSession, script_path: str | None, bundled: Traversable
) -> str:
    return (
        Folder(spark, script_path).read_text(".")
        if script_path
        else bundled.read_text()
    )


def _run_and_read_last_table(
    spark: SparkSession, script: str, data_dir: str, out_dir: str | None, limits: Limits
) -> DataFrame:
    out_dir = out_dir or create_scratch_folder(spark).path
    outputs = run_script(spark, script, data_dir, out_dir, limits)
    if not (tables := [name for name, kind in outputs if kind == "table"]):
        raise ValueError("the script made no table")
    return Store(spark, out_dir).table(tables[-1])


class _ScriptRunner:
    """Execute one script, tracking its export settings and the tables it creates or modifies."""

    def __init__(self, update: Update, sqlite: bool, allow_all_pairs: bool):
        self.update, self.spark = update, update.spark
        self.sqlite = sqlite
        self.allow_all_pairs = allow_all_pairs
        self.output: str | None = None
        self.separator, self.header = "\t", True
        self.made: dict[tuple[str, str], int] = {}
        self.created: dict[str, WriteResult] = {}
        self.unsaved: set[str] = set()

    def run(self, script: str, functions: Sequence[str]) -> dict[tuple[str, str], int]:
        for name in self.update.table_names():
            if _references_table([script, *functions], name):
                self._expose(name)
        for definition in functions:
            self.spark.sql(definition)
        handlers = {
            _NO_OP_PATTERN: lambda: None,
            r"\.mode\s+(tabs|csv|list)": self._set_mode,
            r"\.headers?\s+(on|off)": self._set_header,
            r"\.output(?:\s+(\S+))?": self._set_output,
            r"DROP\s+TABLE\s+(IF\s+EXISTS\s+)?(\w+)": self._drop,
            r"CREATE\s+TABLE\s+(IF\s+NOT\s+EXISTS\s+)?(\w+)\s+AS\b(.*)": self._create,
            r"CREATE\s+TEMP\w*\s+(?:TABLE|VIEW)\s+(\w+)\s+AS\b(.*)": self._view,
            r"(CREATE\s+(?:OR\s+REPLACE\s+)?TEMPORARY\s+FUNCTION\b.*\bRETURN\b.*)": self.spark.sql,
            r"INSERT\s+INTO\s+(\w+)\s+((?:SELECT|WITH|VALUES)\b.*)": self._insert,
            r"UPDATE\s+(\w+)\s+SET\b(.*)": self._change,
            r"DELETE\s+FROM\s+(\w+)(?:\s+WHERE\b(.*))?": self._delete,
            r"((?:SELECT|WITH)\b.*)": self._select,
        }
        for statement in script_text.split_statements(script):
            for pattern, handler in handlers.items():
                if match := re.fullmatch(pattern, statement, re.I | re.S):
                    handler(*match.groups())
                    break
            else:
                raise ValueError(f"unsupported statement: {statement}")
        self._save_changes()
        return self.made

    def _set_mode(self, mode: str) -> None:
        self.separator = _SEPARATORS[mode.lower()]

    def _set_header(self, setting: str) -> None:
        self.header = setting.lower() == "on"

    def _set_output(self, file_name: str | None) -> None:
        is_console = file_name in (None, "stdout")
        self.output = None if is_console else re.sub(r"^\W|[^\w.-]", "_", file_name)

    def _drop(self, if_exists: str | None, name: str) -> None:
        if self.update.has(name := name.lower()):
            self.update.drop(name)
            self.unsaved.discard(name)
            self.created.pop(name, None)
            self.made.pop((name, "table"), None)
        if not self.spark.catalog.dropTempView(name) and not if_exists:
            raise KeyError(f"there is no table {name} to drop")

    def _create(self, if_not_exists: str | None, name: str, query: str) -> None:
        if not self.update.has(name := name.lower()):
            self.created[name] = self._save(name, self._query(query))
        elif not if_not_exists:
            raise TableExistsError(f"the table {name} exists already")

    def _view(self, name: str, query: str) -> None:
        self._query(query).createTempView(name)

    def _insert(self, name: str, query: str) -> None:
        df, target_df = self._query(query), self.update.table(name := name.lower())
        df = df.toDF(*target_df.columns)
        self.update.append(
            name, df.select(*[col(c).cast(t) for c, t in target_df.dtypes])
        )
        self.created.pop(name, None)
        self.made[name, "table"] = self.update.table(name).count()
        self._expose(name)

    def _change(self, name: str, clauses: str) -> None:
        set_clause, condition, *_ = (
            *script_text.split_outside_brackets(clauses, r"\bWHERE\b"),
            "true",
        )
        assignments = [
            item.split("=", 1)
            for item in script_text.split_outside_brackets(set_clause, ",")
        ]
        values = {column.strip().lower(): value for column, value in assignments}
        df = self.spark.table(name)
        column_types = {
            column.lower(): (column, data_type) for column, data_type in df.dtypes
        }
        updated_columns = {}
        for column, value in values.items():
            column, data_type = column_types[column]
            update_expr = f"if({condition}, cast({value} AS {data_type}), `{column}`)"
            updated_columns[column] = expr(self._adapt(update_expr))
        self._defer(name, df.withColumns(updated_columns))

    def _delete(self, name: str, condition: str | None) -> None:
        keep_condition = self._adapt(f"({condition or 'true'}) IS NOT TRUE")
        self._defer(name, self.spark.table(name).filter(keep_condition))

    def _select(self, query: str) -> None:
        """Export a query result. A plain ``SELECT *`` of a script-created table preserves write order."""
        df = self._query(query)
        select_all_match = re.fullmatch(r"SELECT\s+\*\s+FROM\s+(\w+)", query, re.I)
        if table := select_all_match and self.created.get(select_all_match[1].lower()):
            file_name = col("_metadata.file_name")
            sort_key = struct(length(file_name), file_name, "_metadata.row_index")
            sorted_df = table.rows.withColumn("_at", sort_key).orderBy("_at")
            df = sorted_df.drop("_at").toDF(*df.columns)
        name = self.output or "result"
        if (name, "export") in self.made:
            name = f"{name}.{len(self.made)}"
        write = partial(
            write_delimited, df, separator=self.separator, header=self.header
        )
        self.made[name, "export"] = self.update.export(name, write)

    def _query(self, sql: str) -> DataFrame:
        """Return a query's result, adding a numeric suffix to duplicate column names."""
        self._save_changes()
        df = self._checked(self.spark.sql(self._adapt(sql)), sql)
        name_counts, names = Counter(), []
        for name in df.columns:
            names.append(
                f"{name}_{name_counts[name.lower()]}"
                if name_counts[name.lower()]
                else name
            )
            name_counts[name.lower()] += 1
        return df.toDF(*names)

    def _checked(self, rows: DataFrame, description: str) -> DataFrame:
        """Return ``rows``, raising if the query plan has a Cartesian join and those aren't allowed."""
        if not self.allow_all_pairs and has_cartesian_join(rows):
            raise CartesianJoinError(
                f"a join has no equality between its sides; go through the view {PAIR_MEMBERS}, "
                f"or set allow_all_pairs if one side is tiny: {description.strip()}"
            )
        return rows

    def _adapt(self, sql: str) -> str:
        return script_text.translate_sqlite(sql) if self.sqlite else sql

    def _defer(self, name: str, rows: DataFrame) -> None:
        """Stage a change in a temp view, so that consecutive changes rewrite the table only once."""
        self._checked(rows, f"a change of {name}").createOrReplaceTempView(name)
        self.unsaved.add(name.lower())
        self.created.pop(name.lower(), None)

    def _save_changes(self) -> None:
        while self.unsaved:
            if self.update.has(name := self.unsaved.pop()):
                self._save(name, self.spark.table(name))

    def _save(self, name: str, rows: DataFrame) -> WriteResult:
        if self.sqlite:
            rows = rows.withColumnsRenamed(
                {old: new for new, old in SQLITE_COLUMNS.items()}
            )
        result = self.update.replace(name, rows)
        self.made[name, "table"] = result.n_rows
        self._expose(name)
        return result

    def _expose(self, name: str) -> None:
        df = self.update.table(name)
        if self.made.get((name, "table")) in (0, 1):
            # The limit shows in the plan, so joining a single-row totals table passes the Cartesian check.
            df = df.limit(1)
        if self.sqlite:
            df = df.withColumnsRenamed(SQLITE_COLUMNS)
            df.createOrReplaceTempView(SQLITE_TABLES.get(name, name))
        df.createOrReplaceTempView(name)
        if (
            name == "comphet"
            and "v1" in df.columns
            and not self.update.has(PAIR_MEMBERS)
        ):
            members = df.select("var_dbid", explode_member_ids().alias("member_id"))
            members.createOrReplaceTempView(PAIR_MEMBERS)


def _references_table(sql_texts: Sequence[str], table: str) -> bool:
    """Return whether a script or its functions may reference the table; other tables aren't opened."""
    alias = PAIR_MEMBERS if table == "comphet" else SQLITE_TABLES.get(table)
    return not {table, alias}.isdisjoint(
        re.findall(r"\w+", " ".join(sql_texts).lower())
    )
