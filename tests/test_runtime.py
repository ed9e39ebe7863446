from __future__ import annotations

import random
from collections import Counter
from types import SimpleNamespace

import pytest

from homeward.runtime.folders import Folder, get_checkpoint_root
from homeward.runtime.lineage import literal_table
from homeward.runtime.numbering import add_row_numbers
from homeward.runtime.settings import (
    MAX_PARTITIONS,
    MAX_ROWS_PER_TASK,
    overriding,
    partitions_for,
)
from homeward.runtime.skew import SHARD, KeyDistribution, skew_join
from tests.comparison import rows_of


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, salted, how):
    keys = [1] * 40 + [2] * 9 + [None] * 12 + [3, 4, 5]
    left_df = literal_table(
        spark,
        [(key, index % 7) for index, key in enumerate(keys)],
        "key long, value int",
    )
    right_df = literal_table(
        spark,
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (6, "e")],
        "key long, name string",
    )
    assert rows_of(skew_join(left_df, right_df, ["key"], how)) == rows_of(
        left_df.join(right_df, "key", how)
    )


def test_hot_key_is_salted_even_when_its_rows_are_duplicates(spark):
    df = spark.range(0, 900_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key"
    )
    distribution = KeyDistribution.measure(df, ["key"])
    assert distribution.rows == pytest.approx(900_000, rel=0.2)
    assert len(distribution.shards) == 1
    max_shard_size = (
        distribution.scatter(df)
        .groupBy("key", SHARD)
        .count()
        .agg({"count": "max"})
        .first()[0]
    )
    assert max_shard_size <= 100_000


def test_skew_join_rejects_join_types_that_expose_replicated_rows(spark):
    with pytest.raises(ValueError):
        skew_join(spark.range(1), spark.range(1), ["id"], "full")


def test_rows_are_numbered_across_partitions(spark):
    rng = random.Random(0)
    values = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice([5, 5, rng.randrange(50)]))
        for _ in range(400)
    ]
    df = literal_table(spark, values, "team int, score int")
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = rows_of(
            add_row_numbers(df, ["team"], ["score"]).select(
                "team", "position", "score", "group_size"
            )
        )
    group_sizes = Counter(team for team, _ in values)
    assert numbered_rows == [
        (team, position, score, group_sizes[team])
        for team in sorted(group_sizes)
        for position, score in enumerate(sorted(s for t, s in values if t == team), 1)
    ]


def test_partition_count_scales_with_row_count_up_to_a_limit(spark):
    assert partitions_for(spark, 0) == 2
    assert partitions_for(spark, 10**11) == 10**11 // MAX_ROWS_PER_TASK
    assert partitions_for(spark, 10**13) == MAX_PARTITIONS


def test_settings_are_restored_after_a_failure(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(ZeroDivisionError), overriding(spark, overrides):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)


def test_publish_does_not_overwrite_existing_directory(spark, tmp_path):
    for name in ("staged", "final"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path / "staged").publish_as(Folder(spark, tmp_path / "final"))
