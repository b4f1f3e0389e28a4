"""Merged tables survive a writer that stops at any point."""

import os

import pytest
from pyspark.sql import types as T

from marketlens.session import checkpoint_root
from marketlens.sources.merge_table import merge_into, read_batches, read_merged


SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("version", T.LongType()),
                       T.StructField("value", T.StringType())])


def merge(spark, path, batch, rows):
    merge_into(spark.createDataFrame(rows, SCHEMA), path, batch, ["id"], ["version"])


def table(spark, path, order=("version",)):
    return {r.id: r.value for r in read_merged(spark, path, SCHEMA, ["id"], order).collect()}


def test_greatest_version_wins_in_any_order(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    assert table(spark, path) == {}
    merge(spark, path, 0, [(1, 2, "new"), (2, 1, "b")])
    merge(spark, path, 1, [(1, 1, "late"), (3, 1, "c")])
    merge(spark, path, 2, [(1, 1, "late"), (3, 1, "c")])
    merge(spark, path, 3, [])
    assert table(spark, path) == {1: "new", 2: "b", 3: "c"}
    assert table(spark, path, ["_batch"]) == {1: "late", 2: "b", 3: "c"}


def test_replayed_batch_replaces_only_itself(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    merge(spark, path, 0, [(1, 1, "a")])
    before = sorted(os.listdir(f"{path}/_batch=0"))
    merge(spark, path, 1, [(2, 1, "half")])
    merge(spark, path, 1, [(2, 1, "whole"), (3, 1, "c")])
    assert sorted(os.listdir(f"{path}/_batch=0")) == before
    assert table(spark, path) == {1: "a", 2: "whole", 3: "c"}
    assert read_batches(spark, path, SCHEMA).count() == 3


def test_a_write_that_stopped_does_not_count(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    merge(spark, path, 0, [(1, 1, "a")])
    os.makedirs(f"{path}/.spark-staging-dead/_batch=1")
    os.makedirs(f"{path}/_temporary/0")
    assert table(spark, path) == {1: "a"}
    merge(spark, path, 1, [(1, 2, "b")])
    assert table(spark, path) == {1: "b"}


def test_cluster_needs_a_shared_folder():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://cluster:7077"
        getConf = staticmethod(Conf)
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
