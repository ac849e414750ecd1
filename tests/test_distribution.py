"""Test distributed primitives: salted joins, row numbering and connected components."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quadrat import files
from quadrat.operators import repeats, skew
from quadrat.operators.components import with_component
from quadrat.operators.ordering import number_rows, top_k
from quadrat.workspace import make_unique_path, get_shared_dir, create_small_df
from tests.samples import expected_components, rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    left_df = spark.range(300).selectExpr(
        "id AS a", "array(0D, -0D, NULL, id)[id % 4] AS key"
    )
    right_df = spark.range(90).selectExpr(
        "id AS b", "array(0D, NULL, id)[id % 3] AS key"
    )
    assert rows(skew.salted_join(left_df, right_df, ["key"], how)) == rows(
        left_df.join(right_df, "key", how)
    )


def test_salting_spreads_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(400).selectExpr("id", "7 AS key")
    joined_df = skew.salted_join(
        skewed_df, skewed_df.withColumnRenamed("id", "other"), ["key"]
    )
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 400**2 and max(partition_sizes) < 400**2 / 2


def test_salting_spreads_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(4000, numPartitions=40).selectExpr("7L AS id")
    joined_df = skew.salted_join(duplicates_df, spark.range(10), ["id"], "left")
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000


def test_all_hot_keys_are_salted_at_high_cardinality(spark, as_if_large):
    left_df = spark.range(60_000 * 7).selectExpr("id % 60000 AS key", "id AS a")
    right_df = left_df.withColumnRenamed("a", "b")
    hot_keys = skew.find_hot_keys(left_df, right_df, ["key"])
    assert hot_keys.keys == 60_000
    assert hot_keys.mark(left_df, F.xxhash64("key")).filter("_hot IS NULL").isEmpty()
    assert (
        skew.salted_join(left_df, right_df, ["key"], hot=hot_keys).count()
        == 60_000 * 49
    )


def test_finds_all_duplicates_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLOTS", 4)
    flagged_df = repeats.with_duplicate_candidate_flag(
        spark.range(600).selectExpr("id", "id % 500 AS v"), ["v"]
    )
    id_pairs = rows(
        repeats.with_canonical_id(flagged_df.filter("may_recur"), "id", ["v"]),
        "id",
        "kept_id",
    )
    assert 200 < len(id_pairs) < 600
    assert [pair for pair in id_pairs if pair[0] != pair[1]] == [
        (500 + i, i) for i in range(100)
    ]


def test_top_k_ranks_fewer_than_k_rows(spark, as_if_large):
    assert rows(top_k(spark.range(4), 5, [F.desc("id")])) == [
        (1, 3),
        (2, 2),
        (3, 1),
        (4, 0),
    ]


def test_wide_rows_are_not_broadcast(spark, capsys):
    keys_df = spark.range(200)
    wide_df = keys_df.selectExpr(
        "id", "array(struct(map(1, repeat(string(id), 100000)))) AS payload"
    )
    skew.broadcast_or_salted_join(keys_df, wide_df, ["id"]).explain()
    assert "Broadcast" not in capsys.readouterr().out
    skew.broadcast_or_salted_join(keys_df, wide_df.limit(3), ["id"]).explain()
    assert "Broadcast" in capsys.readouterr().out


def test_rows_are_numbered_across_partitions(spark, as_if_large):
    values_df = spark.range(500).selectExpr(
        "id", "if(id % 3 = 0, 5, id * 37 % 101) AS value"
    )
    numbered_df, total = number_rows(values_df, ["value", "id"])
    assert numbered_df.rdd.getNumPartitions() > 1 and total == 500
    assert [row[2] for row in rows(numbered_df, "value", "id", "position")] == list(
        range(1, 501)
    )


@pytest.mark.parametrize("remainder_links", [0, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, remainder_links):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(400)] + [(650, leaf) for leaf in range(500, 700)]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(150)]
    components_df = with_component(
        spark.range(1000),
        "id",
        create_small_df(spark, edges, "a long, b long"),
        remainder_links,
    )
    assert dict(rows(components_df)) == expected_components(range(1000), edges)


def test_intermediate_results_use_shared_dir(spark):
    assert make_unique_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_create_temp_dir_rejects_existing_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temp_dir(spark, str(tmp_path))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
