from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import pytest
from pyspark.sql import SparkSession

from earnlens.session import build_session
from earnlens.sources.files import Folder

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[4]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure: Callable[[dict[str, str]], None]) -> None:
    """Spread even small inputs over many shuffle partitions to simulate a large table."""
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stop_at_rename(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Fail the given rename calls (1-based), counting only those whose target matches a pattern."""
    original_rename = Folder.rename

    def inject_failures(pattern: str, *failing_calls: int) -> None:
        match_counter = count(1)

        def failing_rename(self: Folder, name: str, new_name: str) -> None:
            if re.fullmatch(pattern, new_name) and next(match_counter) in failing_calls:
                raise InterruptedError("stopped by the test")
            original_rename(self, name, new_name)

        monkeypatch.setattr(Folder, "rename", failing_rename)

    return inject_failures


@pytest.fixture
def stop_at_commit(stop_at_rename: Callable[..., None]) -> Callable[..., None]:
    """Fail the given table commits (1-based) after their data files have been written."""
    return partial(stop_at_rename, r"current/\d+\.json")
