"""Command-line interface. Run with ``python -m kinsift`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kinsift.functions.vocabulary import Limits
from kinsift.models import ancestry, phenotypes, scoring
from kinsift.plans import (
    audits,
    candidates,
    casework,
    colocated,
    estimates,
    extracts,
    genetics,
    layout_queries,
    loads,
    lookups,
    maintenance,
    relatedness,
    reports,
    scripting,
    sql_access,
)
from kinsift.plans.loader import load_files
from kinsift.schema import LAYOUTS
from kinsift.session import build_session
from kinsift.sources import catalog
from kinsift.sources.store import Store
from kinsift.streaming import arrivals, ingest, monitors
from kinsift.streaming.runner import Pace

_JOB_MODULES = (
    *(
        loads,
        layout_queries,
        maintenance,
        audits,
        reports,
        candidates,
        scripting,
        extracts,
    ),
    *(
        genetics,
        relatedness,
        estimates,
        scoring,
        ancestry,
        phenotypes,
        ingest,
        arrivals,
        monitors,
    ),
    *(lookups, colocated, casework, sql_access),
)

# Job parameters that take a config dataclass, whose fields are set individually with --set.
_COMPOUND_ARGUMENTS = {"limits": Limits, "pace": Pace, "lookups": lookups.Lookups}

_LOAD_FLAGS = {
    "genotypes": "also store a call per sample",
    "genotype_text": "and its cells as written",
    "searchable": "file a new store for lookups, small deliveries and joins",
    "keep_non_numbers": "keep the text that stands in numeric columns",
    "skip_damaged": "set a cut or corrupt gzip file aside instead of stopping",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public ``(spark, data_dir, ...) -> DataFrame`` function."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and function.__annotations__["return"] == "DataFrame"
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kinsift").setLevel(logging.INFO)
    spark = build_session(f"kinsift {args.command}")
    if args.command == "load":
        load_kwargs = {name: getattr(args, name) for name in ("layout", *_LOAD_FLAGS)}
        _print_store_summary(
            load_files(spark, args.index, args.out, base_dir=args.base, **load_kwargs)
        )
    elif args.command == "show":
        _print_store_summary(Store(spark, args.store))
    elif args.command == "report":
        target = Store(spark, args.out)
        casework.publish_family_reports(Store(spark, args.store), target, args.family)
        _print_store_summary(target)
    elif args.command == "register":
        _print_store_summary(catalog.register(spark, args.store, args.database))
    elif args.command == "views":
        print(catalog.build_duckdb_views_script(spark, args.store))
    elif args.command == "sql":
        sql_access.query_store(spark, args.store, args.query).show(
            args.rows, truncate=40
        )
    else:
        raw_settings = dict(assignment.partition("=")[::2] for assignment in args.set)
        _run_job(spark, args.job, args.data, args.out, raw_settings).show(truncate=40)
        if args.out:
            _print_store_summary(Store(spark, args.out))


def _print_store_summary(store: Store) -> None:
    print(f"{store.folder.path}, version {store.version}")
    print(f"tables: {', '.join(store.table_names())}")
    for name in store.export_names():
        print(f"export {name}: {store.export_path(name)}")


def _run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    out_dir: str | None,
    raw_settings: dict[str, str],
) -> DataFrame:
    """Run a job. Unless it writes its own output, save the result as table ``name`` in ``out_dir``."""
    job = discover_jobs()[name]
    parameters = inspect.signature(job).parameters
    raw_settings, job_kwargs = dict(raw_settings), {}
    for param_name, config_cls in _COMPOUND_ARGUMENTS.items():
        overridden_fields = [
            field
            for field in dataclasses.fields(config_cls)
            if field.name in raw_settings
        ]
        if param_name in parameters and overridden_fields:
            values = {
                field.name: _parse_value(raw_settings.pop(field.name), field.type)
                for field in overridden_fields
            }
            job_kwargs[param_name] = config_cls(**values)
    if unknown_keys := raw_settings.keys() - parameters.keys():
        raise TypeError(f"{name} takes no {', '.join(sorted(unknown_keys))}")
    job_kwargs |= {
        key: _parse_value(text, parameters[key].annotation)
        for key, text in raw_settings.items()
    }
    if "out_dir" in parameters:
        return job(spark, data_dir, out_dir=out_dir, **job_kwargs)
    result_df = job(spark, data_dir, **job_kwargs)
    if not out_dir:
        return result_df
    with Store(spark, out_dir).update() as update:
        return update.replace(name, result_df).rows


def _parse_value(text: str, annotation: str) -> Any:
    """Parse a setting as JSON. For string parameters, ids such as 1001 or null remain strings."""
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        return text
    if "str" not in annotation or isinstance(value, str):
        return value
    return (
        list(map(str, value))
        if isinstance(value, list) and "Sequence" in annotation
        else text
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kinsift")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")
    show = commands.add_parser(
        "show", help="list a store's tables, and where its exports are"
    )
    show.add_argument("store")

    sql = commands.add_parser("sql", help="query a store's tables by name")
    sql.add_argument("store")
    sql.add_argument("query", help="Spark SQL, which may call the screens' tests")
    sql.add_argument("--rows", type=int, default=20, help="how many rows to show")
    register = commands.add_parser(
        "register", help="enter a store's tables in the metastore"
    )
    register.add_argument("store")
    register.add_argument("database", help="name of a new database")
    views = commands.add_parser(
        "views", help="print a script that opens a store in DuckDB"
    )
    views.add_argument("store")

    load = commands.add_parser(
        "load", help="load the files that an index names into a store"
    )
    load.add_argument("index", help="tab-separated index with one line per family")
    load.add_argument("out", help="folder of the store, which may exist already")
    load.add_argument("--layout", choices=LAYOUTS, default="wide")
    for name, help_text in _LOAD_FLAGS.items():
        load.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )
    load.add_argument(
        "--base", help="where relative paths start (default: the index's folder)"
    )

    report = commands.add_parser("report", help="publish all reports for some families")
    report.add_argument("store")
    report.add_argument("out", help="folder of the store to write to")
    report.add_argument("family", nargs="+")

    run = commands.add_parser("run", help="run a job and show the start of its result")
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data", help="a store, or a folder of <table>.parquet")
    run.add_argument("--out", help="folder of the store to write to")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job, a screen limit, a lookup or a stream's pace; lists as JSON",
    )
    return parser


if __name__ == "__main__":
    main()
