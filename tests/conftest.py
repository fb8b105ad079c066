from __future__ import annotations

from itertools import count

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from marketlake.catalog import files
from marketlake.catalog.warehouse import Warehouse
from marketlake.session import build_session, create_small_df, unique_name

# Each Hypothesis example runs Spark jobs, so use a small, deterministic set.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows, optionally repartitioned."""

    def create_df(schema, *rows, partitions=None):
        df = create_small_df(spark, rows, schema)
        return df.repartition(partitions) if partitions else df

    return create_df


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), unique_name("test"))


@pytest.fixture
def setting(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


class SimulatedCrash(BaseException):
    """Simulates process termination, bypassing ``except Exception`` handlers."""


@pytest.fixture
def killed_at(monkeypatch):
    """Run a job, inject a crash just before its n-th catalog or file system mutation, and return whether it crashed.

    All subsequent mutations also fail and nothing is cleaned up, as if the process had been killed.
    """

    def run(crash_step, job):
        step_counter, crashed = count(), []

        def with_crash_injection(operation, is_mutation=lambda *_: True):
            def wrapper(*args, **kwargs):
                if crashed or (is_mutation(*args) and next(step_counter) == crash_step):
                    crashed.append(True)
                    raise SimulatedCrash
                return operation(*args, **kwargs)

            return wrapper

        with monkeypatch.context() as patch:
            patch.setattr(
                SparkSession,
                "sql",
                with_crash_injection(
                    SparkSession.sql, lambda _, query: not query.startswith("SHOW")
                ),
            )
            for target, name in (
                (files, "move"),
                (files, "write_text"),
                (files.TempDirectory, "remove"),
            ):
                patch.setattr(target, name, with_crash_injection(getattr(target, name)))
            try:
                job()
            except SimulatedCrash:
                return True
        return False

    return run
