import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.files import FileAccessTracker
from tests.plans import get_query_plan
from tests.rows import write_landing
from tickerloom import Lake, build_session
from tickerloom.execution import MAX_BROADCAST_ROWS_KEY


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        # Retry failed tasks once to mimic cluster behaviour.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # The tests run thousands of tiny stages, so compilation and planning dominate runtime.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.ui.explainMode": "simple",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> Path:
    """Return the generated landing directory used by most full-table tests."""
    return data_root / "sf0.01"


@pytest.fixture
def make_lake(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Lake]:
    """Return a factory that builds a lake from rows by table name. Omitted tables are empty."""

    def build_lake(**tables: list) -> Lake:
        root = tmp_path_factory.mktemp("lake")
        return Lake(
            spark,
            str(write_landing(root / "landing", **tables)),
            str(root / "warehouse"),
        )

    return build_lake


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable broadcast joins to exercise the join strategies used for large tables."""
    config_keys = (MAX_BROADCAST_ROWS_KEY, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    yield
    for key in config_keys:
        spark.conf.unset(key)


@pytest.fixture
def written_plans(monkeypatch, no_broadcasts) -> list[str]:
    """Capture the query plan of every Parquet write, as it would be planned for large inputs."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_query_plan(writer._df))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr("tickerloom.execution._ROW_GROUP_BYTES", 0)
    return plans


@pytest.fixture
def accesses(monkeypatch, tmp_path_factory) -> FileAccessTracker:
    """Start tracking the directories listed and files opened by Spark tasks."""
    return FileAccessTracker(monkeypatch, tmp_path_factory.mktemp("accesses"))
