from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from kinsift.inspection import iter_plan_nodes
from kinsift.operators.skew import MIN_HOT_ROWS_CONF
from kinsift.plans.screening import PRUNE_THRESHOLD_CONF
from kinsift.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("kinsift-tests", "local[*, 2]", conf)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Force large-table code paths on small tables: shuffle joins, many tasks and salted keys."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure(MIN_HOT_ROWS_CONF, 1)


@pytest.fixture
def with_pruned_pairs(configure: Callable[[str, object], None]) -> None:
    configure(PRUNE_THRESHOLD_CONF, 0)


@pytest.fixture
def broadcasts(monkeypatch: pytest.MonkeyPatch) -> list[set[str]]:
    """Capture the column names of each broadcast exchange planned for a Parquet write."""
    broadcast_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        exchanges = (
            node
            for node in iter_plan_nodes(writer._df)
            if node.nodeName() == "BroadcastExchange"
        )
        broadcast_columns.extend(
            [set(node.schema().fieldNames()) for node in exchanges]
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return broadcast_columns


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def cohort_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    rows = made_up.make_edge_case_cohort(seed=1)
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"), **rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Provide a factory that writes rows as tables in a new temporary folder and returns its path."""
    return lambda **rows: made_up.write_tables(
        tmp_path_factory.mktemp("tables"), **rows
    )


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "store")
