"""Tests for the join, ranking and graph operators designed for large, skewed data."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, rank, spark_partition_id

from tallybridge import session
from tallybridge.operators import hierarchy, scaling
from tallybridge.operators.alignment import align_views
from tallybridge.operators.components import connected_components
from tallybridge.plans.sql import load_statement
from tallybridge.sources.catalog import Catalog
from tallybridge.sources.table import rebalance_by_partition
from tallybridge.sources.views import View
from tests.compare import assert_same_rows, get_executed_plan


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows have key 0 and a tenth of the rest have a null key."""
    return spark.range(3000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, id DIV 10 * 10)) AS key", "id"
    )


def max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(any_session, how):
    skewed_df = make_skewed_df(any_session)
    lookup_df = any_session.range(1000).selectExpr("id DIV 2 AS key", "id AS found")
    assert_same_rows(
        scaling.lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_broadcast_limit_scales_with_smaller_heap():
    def get_limit_mib(master, heap):
        settings = {scaling.DRIVER_MEMORY_SETTING: heap, "spark.executor.memory": "2g"}
        context = SimpleNamespace(master=master)
        return (
            scaling.get_broadcast_limit(
                SimpleNamespace(conf=settings, sparkContext=context)
            )
            >> 20
        )

    assert [get_limit_mib("local[2]", heap) for heap in ("512m", "4g", "64g")] == [
        16,
        128,
        256,
    ]
    assert [get_limit_mib("yarn", heap) for heap in ("512m", "4g", "64g")] == [
        16,
        64,
        64,
    ]


@pytest.mark.parametrize(
    "limit, within, beyond", [("100k", 900, 1_100), ("2MB", 20_000, 22_000)]
)
def test_lookup_is_broadcast_only_within_limit(spark, limit, within, beyond):
    limited_session = spark.newSession()
    limited_session.conf.set(scaling.BROADCAST_LIMIT_SETTING, limit)
    for length, strategy in [(within, "BroadcastHashJoin"), (beyond, "SortMergeJoin")]:
        lookup_df = limited_session.range(100).selectExpr(
            "id AS key", f"randstr({length}, 0) AS text"
        )
        assert strategy in get_executed_plan(
            scaling.lookup_join(
                make_skewed_df(limited_session), lookup_df, ["key"], "left"
            )
        )


def test_skewed_key_is_distributed_across_partitions(strained):
    joined_df = scaling.lookup_join(
        make_skewed_df(strained), strained.range(3000).toDF("key"), ["key"]
    )
    assert max_partition_share(session.checkpoint(joined_df).filter("key = 0")) < 0.3


def test_single_period_is_written_by_multiple_tasks(strained):
    df = strained.range(3000).selectExpr("string(id) AS org_unit", "'202304' AS period")
    assert (
        max_partition_share(session.checkpoint(rebalance_by_partition(df, "period")))
        < 0.8
    )


def test_distributed_rank_matches_window_rank(any_session):
    df = any_session.range(2000).selectExpr(
        "int(id % 3 = 0) AS part", "nullif(hash(id) % 200, 0) AS score"
    )
    expected_df = df.withColumn(
        "rank", rank().over(Window.partitionBy("part").orderBy(desc("score")))
    )
    assert_same_rows(
        scaling.with_distributed_rank(df, ["part"], [desc("score")], "rank"),
        expected_df,
    )


def test_paged_cross_join_splits_large_input_into_pages(any_session, monkeypatch):
    monkeypatch.setattr(scaling, "_PAGE_BYTES", 500)
    paged_df = scaling.cross_join_paged(
        any_session.range(2), any_session.range(100).toDF("item"), "page"
    )
    assert paged_df.count() == 8
    assert_same_rows(
        paged_df.selectExpr("id", "inline(page)"),
        [(row, item) for row in range(2) for item in range(100)],
    )


def test_single_key_join_fanout_is_distributed_across_partitions(
    strained, worked_example
):
    def make_view(name, n_rows):
        df = strained.range(n_rows).selectExpr(
            "'North' AS district", "DATE'2023-04-01' AS reported_month", "id"
        )
        return View(name, df)

    catalog = Catalog(strained, worked_example)
    views = [
        make_view("a", 300),
        make_view("b", 0),
        make_view("c", 100),
        make_view("d", 2),
    ]
    aligned_df = session.checkpoint(
        align_views(views, catalog["org_units"], catalog["option_combos"])
    )
    assert (
        aligned_df.count()
        == aligned_df.dropna(subset=["a__id", "c__id", "d__id"]).distinct().count()
        == 60_000
    )
    assert max_partition_share(aligned_df) < 0.4


def test_connected_components_handles_long_chains_stars_and_cycles(any_session):
    ids = [f"n{number:04}" for number in random.Random(0).sample(range(10_000), 400)]
    chain = ids[:200]
    star = ids[200:396]
    cycle = ids[396:]
    edges = [("big", *pair) for pair in zip(chain, chain[1:])] + [
        ("big", star[0], node) for node in star
    ]
    edges += [("small", *pair) for pair in zip(cycle, [*cycle[1:], cycle[0]])]
    components_df = connected_components(
        any_session.createDataFrame(edges, "part STRING, a STRING, b STRING")
    )
    assert_same_rows(
        components_df,
        [(node, min(nodes)) for nodes in (chain, star, cycle) for node in nodes],
    )


def test_ancestor_traversal_handles_deep_hierarchies_and_long_cycles(spark):
    parent_expr = "CASE WHEN id = 0 THEN NULL WHEN id = 150 THEN 186 ELSE id - 1 END"
    units_df = spark.range(190).selectExpr(
        "string(id) AS org_unit",
        f"string({parent_expr}) AS parent_id",
        "int(id) AS level",
    )
    expected = {unit: (list(range(unit, -1, -1)), "root") for unit in range(150)}
    expected |= {
        unit: ([*range(unit, 149, -1), *range(186, unit, -1)], "cycle")
        for unit in range(150, 190)
    }
    traversals = hierarchy.traverse_ancestors(units_df, "level").collect()
    assert {
        int(row.org_unit): (row.carried, row.ending) for row in traversals
    } == expected


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    first, second = (session.create_scratch_dir(spark, "job") for _ in range(2))
    assert first != second and first.startswith(session.ensure_checkpoint_dir(spark))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
