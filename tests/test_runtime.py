from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from feedforge.runtime import (
    CHECKPOINT_SETTING,
    cached,
    shuffle_cleanup,
    new_scratch_path,
    spooled,
    repartition_small_scan,
)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "sets")
    configured_session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "sets").startswith(
        "hdfs:///shared/sets-"
    )


def test_cached_coalesces_small_shuffle_and_restores_session_conf(spark):
    original_conf = spark.conf.getAll
    with cached(spark.range(100).selectExpr("id % 50 AS key").distinct()) as df:
        assert df.rdd.getNumPartitions() == 1
    assert not df.is_cached
    assert spark.conf.getAll == original_conf


def test_spooled_tables_are_removed_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    input_dfs = {"few": spark.range(3), "none": spark.range(0)}
    with pytest.raises(InterruptedError), spooled(spark, input_dfs) as tables:
        assert {name: df.count() for name, df in tables.items()} == {
            "few": 3,
            "none": 0,
        }
        assert list(checkpoint_dir.glob("spool-*"))
        raise InterruptedError
    assert not list(checkpoint_dir.glob("spool-*"))


def test_repartitions_only_scans_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    original_conf = spark.conf.getAll
    with ExitStack() as first_context:
        first_context.enter_context(shuffle_cleanup(spark))
        cleanup_conf = spark.conf.getAll
        with shuffle_cleanup(spark):
            first_context.close()
            assert spark.conf.getAll == cleanup_conf != original_conf
    assert spark.conf.getAll == original_conf
