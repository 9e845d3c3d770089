import os
from collections.abc import Callable, Iterator

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from casalens.session import build_session
from tests import expected, rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the large-data code paths on small inputs: many partitions, no broadcast joins, large-group handling."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("casalens.operators.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("casalens.operators.joins.ROWS_PER_SALT", 3)
    monkeypatch.setattr("casalens.operators.medians.VALUES_PER_GROUP", 8)


@pytest.fixture(scope="session")
def samples() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder of the sample sources."
    )


@pytest.fixture(scope="session")
def sample(samples: str) -> str:
    """Return the source directory of the medium sample export."""
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def small_sample(samples: str) -> str:
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small source directory with nulls, ties, duplicates, skewed keys and edge-case text."""
    return rows.write_source(tmp_path_factory.mktemp("odd"), **rows.make_dirty_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return rows.write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def homes(sample: str) -> pd.DataFrame:
    """Return the sample's homes with their `subset`, computed without Spark, in export order and indexed by id."""
    return expected.homes(sample)
