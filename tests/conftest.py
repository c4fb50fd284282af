"""Shared fixtures for the Spark session and test exports."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from mailstrata.session import get_session
from tests import odd_rows
from tests.support import ARROW_BATCH_BYTES_KEY, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, since results must not depend on the time zone."""
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Allocating production-sized buffers costs more than processing the test inputs.
            "spark.buffer.pageSize": "1m",
            "spark.broadcast.blockSize": "256k",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample exports ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def exports(samples, tmp_path_factory) -> dict[str, str]:
    """Return the export directories keyed by name."""
    return {
        "sample": str(samples / "sf0.01"),
        "large": str(samples / "sf0.1"),
        "odd": write_export(tmp_path_factory.mktemp("odd"), odd_rows.tables()),
        "empty": write_export(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that even small inputs span multiple tasks."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def largest_batch(spark, configure, monkeypatch, tmp_path_factory):
    """Unset the session's Arrow batch byte limit and return a function reporting the largest batch size in bytes."""
    configure({ARROW_BATCH_BYTES_KEY: 1})
    spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    sizes_dir = tmp_path_factory.mktemp("batches")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        (sizes_dir / uuid.uuid4().hex).write_text(str(batch.nbytes))
        return batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    return lambda: max(int(size_file.read_text()) for size_file in sizes_dir.iterdir())
