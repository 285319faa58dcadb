from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from scanlake.plans import lineage, sizing
from scanlake.plans.parallel import run_concurrently


def make_unconfigured_session(master: str) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf={})


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    session = SimpleNamespace(sparkContext=spark.sparkContext, conf={})
    lineage.get_checkpoint_dir(session)
    session.conf[lineage.CHECKPOINT_DIR_KEY] = "hdfs://cluster/shared/"
    assert lineage.new_scratch_path(session, "job").startswith(
        "hdfs://cluster/shared/scanlake/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(make_unconfigured_session(master))


def test_local_session_defaults_to_temp_checkpoint_dir():
    assert Path(
        lineage.get_checkpoint_dir(make_unconfigured_session("local[2]"))
    ).is_dir()


@pytest.mark.parametrize(
    ("setting", "limit"), [("10MB", 10 * 2**20), ("64b", 64), ("-1", -1)]
)
def test_broadcast_limit_is_read_from_session_config(spark, configure, setting, limit):
    configure("spark.sql.autoBroadcastJoinThreshold", setting)
    assert sizing.broadcast_limit(spark) == limit


def test_run_concurrently_raises_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_only_simple_scans_of_small_files_are_known_broadcastable(
    spark, data_dir, configure
):
    advisories_df = spark.read.parquet(f"{data_dir}/advisories.parquet")
    assert sizing.is_known_broadcastable(advisories_df.groupBy("ecosystem").count())
    assert not sizing.is_known_broadcastable(
        advisories_df.selectExpr("explode(aliases)")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert not sizing.is_known_broadcastable(advisories_df.select("withdrawn"))
