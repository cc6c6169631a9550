import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, sha2, spark_partition_id

from stackmine.operators import key_filters
from stackmine.operators.joins import (
    compute_grid_shape,
    rank_rows,
    salted_join,
    skew_join,
    top_n_per_key,
)
from stackmine.operators.key_filters import build_bloom_filter, prefilter_by_keys
from stackmine.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.plans import (
    NO_BROADCAST_CONF,
    executed_plan_nodes,
    partition_sizes,
    count_shuffled_rows,
)


@pytest.fixture
def lopsided(spark):
    """A skewed DataFrame in which key 0 holds a third of the rows."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def _get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(lopsided, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = lopsided.withColumn("payload", sha2(col("id").cast("string"), 512))
    joined = (
        skew_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max(concat("payload", "count")))
    )
    assert "skew=true" in _get_executed_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, lopsided, how):
    lookup = spark.range(20).selectExpr("id div 2 AS key", "id AS value")
    df = lopsided.where("id < 3000")
    assert_same_rows(salted_join(df, lookup, "key", how), df.join(lookup, "key", how))


def test_high_fan_out_key_is_spread_across_partitions_with_default_skew_settings(
    spark, settings
):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(900).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined = salted_join(df, df.toDF("other", "key"), "key", fans_out=True)
    sizes = [size for _, size in joined.groupBy(spark_partition_id()).count().collect()]
    assert sum(sizes) == 300 * 300 + 600
    assert max(sizes) < 0.3 * sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_grid_salted_join_matches_plain_join(spark, how):
    """Keys 0, 1 and 2 are hot on the left, the right and both sides, respectively. Key 3 and null are hot but unmatched."""

    def create_join_input(counts_by_key, key_type, value_column):
        rows = [
            (key, "k", n // 2)
            for key, count in counts_by_key.items()
            for n in range(count)
        ]
        return spark.createDataFrame(
            rows, f"key {key_type}, other_key string, {value_column} int"
        )

    df = create_join_input(
        {0: 1600, 1: 1, 2: 40, 3: 1500, None: 40, 4: 2}, "int", "mine"
    )
    lookup = create_join_input(
        {0: 1, 1: 1600, 2: 40, None: 40, 4: 3, 5: 1}, "bigint", "theirs"
    )
    join_keys = ["key", "other_key"]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("stackmine.operators.joins.task_count", lambda spark: 8)
        assert_same_rows(
            salted_join(df, lookup, join_keys, how, fans_out=True),
            df.join(lookup, join_keys, how),
        )


@given(st.integers(1, 10**9), st.integers(1, 10**9), st.integers(1, 10**5))
def test_grid_shape_approximates_target_cell_count_and_is_bounded_by_row_counts(
    n_rows, n_lookup, n_cells
):
    row_parts, lookup_parts = compute_grid_shape(n_rows, n_lookup, n_cells)
    assert 1 <= row_parts <= n_rows and 1 <= lookup_parts <= n_lookup
    assert min(n_cells, n_rows * n_lookup) / 2 <= row_parts * lookup_parts < 2 * n_cells


@pytest.mark.parametrize("is_mirrored", [False, True])
def test_one_sided_skew_is_spread_without_replicating_skewed_side(
    spark, settings, is_mirrored
):
    settings({"spark.sql.shuffle.partitions": "200", **NO_BROADCAST_CONF})
    projects = spark.range(10).selectExpr("id AS project_id", "id AS root")
    traversals = spark.range(200_000).selectExpr("id % 10 AS root", "id AS node")
    joined = salted_join(
        *((traversals, projects) if is_mirrored else (projects, traversals)),
        "root",
        fans_out=True,
    )
    assert count_shuffled_rows(joined) < 1.01 * 200_010
    sizes = partition_sizes(joined)
    assert sum(sizes) == 200_000 and max(sizes) < 4_000


def test_grid_salted_join_spreads_output_when_one_side_is_broadcast(spark, settings):
    settings({"spark.sql.shuffle.partitions": "16"})
    traversal = spark.range(20_000, numPartitions=1).selectExpr(
        "0L AS root", "id AS node"
    )
    assert (
        max(
            partition_sizes(
                salted_join(
                    spark.range(1).toDF("root"), traversal, "root", fans_out=True
                )
            )
        )
        < 4_000
    )


def test_evenly_distributed_keys_are_not_salted(spark, settings):
    settings({"spark.sql.shuffle.partitions": "16", **NO_BROADCAST_CONF})
    df = spark.range(3_000).selectExpr("id", "id % 100 AS key")
    joined = salted_join(df, df.selectExpr("-id AS other", "key"), "key", fans_out=True)
    assert count_shuffled_rows(joined) == 6_000
    assert "_row_part" not in _get_executed_plan(joined)


@pytest.mark.parametrize(
    ("max_bytes", "max_strays"), [(1 << 20, 1_000), (1 << 16, 12_000)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, max_bytes, max_strays
):
    values = spark.range(200_000).selectExpr(
        "id < 100000 AS is_key", "concat('https://example.org/', id) AS url"
    )
    might_contain = build_bloom_filter(values.where("is_key").select("url"), max_bytes)
    match_counts = dict(
        values.where(might_contain(col("url"))).groupBy("is_key").count().collect()
    )
    assert match_counts[True] == 100_000 and match_counts[False] < max_strays


@pytest.mark.parametrize("is_stored", [True, False])
def test_keys_exceeding_bloom_filter_capacity_are_matched_in_batches(
    spark, monkeypatch, is_stored
):
    """A single Bloom filter of this size would have a false positive rate of about 20%."""
    df = spark.range(200_000, numPartitions=40).selectExpr(
        "id % 160000 AS key", "id % 2 = 0 AS is_wanted"
    )
    df = materialize(df) if is_stored else df
    keys = spark.range(0, 170_000, 2).toDF("key")
    materialized = []
    monkeypatch.setattr(
        key_filters,
        "materialize",
        lambda table: materialized.append(table) or materialize(table),
    )
    match_counts = dict(
        prefilter_by_keys(df, keys, "key", max_bytes=1 << 15)
        .groupBy("is_wanted")
        .count()
        .collect()
    )
    assert match_counts[True] == 100_000 and match_counts[False] < 4_000
    if is_stored:
        scans = [
            node
            for batch in materialized[1:]
            for node in executed_plan_nodes(batch)
            if node.nodeName().startswith("Scan")
        ]
        assert (
            sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
            == 200_000
        )


def test_bloom_filter_matches_across_integer_types_and_ignores_nulls(spark):
    values = spark.createDataFrame([(1,), (2,), (None,)], "value int")
    keys = spark.createDataFrame([(1,), (1,), (None,)], "key bigint")
    assert_same_rows(values.where(build_bloom_filter(keys)(col("value"))), [(1,)])
    assert values.where(build_bloom_filter(keys.limit(0))(col("value"))).isEmpty()


def test_top_n_per_key_applies_partial_limit_before_shuffle(lopsided):
    assert "row_number(), 3, Partial" in _get_executed_plan(
        top_n_per_key(lopsided, ["key"], ["id"], 3)
    )


def test_ranks_are_consecutive_across_partitions_of_hot_key(lopsided, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    ranked = rank_rows(lopsided, ["key"], [desc("id")]).select(
        "id", "rank_no", "group_size"
    )
    assert_same_rows(
        ranked,
        [(n, 1, 1) if n % 3 else (n, 20_000 - n // 3, 20_000) for n in range(60_000)],
    )
