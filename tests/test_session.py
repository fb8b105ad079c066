from functools import partial
from threading import Barrier
from types import SimpleNamespace

import pytest

from marketlake import session
from marketlake.queries import inputs
from tests.support import data_dir


def test_shared_dir_requires_configured_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        session.get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_cluster_session({}))


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    context, barrier = spark.sparkContext, Barrier(2)

    def run_job(name):
        context.setLocalProperty("own", name)
        barrier.wait(timeout=30)
        return context.getLocalProperty("inherited"), context.getLocalProperty("own")

    context.setLocalProperty("inherited", "yes")
    assert session.run_concurrently(
        spark, [partial(run_job, "a"), partial(run_job, "b")]
    ) == [("yes", "a"), ("yes", "b")]


def test_only_small_inputs_are_repartitioned(spark, monkeypatch):
    def count_partitions():
        return inputs.read_text_table(
            spark, data_dir("sf0.1"), "staged_lines"
        ).rdd.getNumPartitions()

    assert (count_partitions() > 1) == (spark.sparkContext.defaultParallelism > 1)
    monkeypatch.setattr(inputs.files, "total_size", lambda *_: 10**12)
    assert count_partitions() == 1
