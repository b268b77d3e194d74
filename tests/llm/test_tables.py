import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from fadeline.llm import tables
from tests.llm.support import (
    simulate_large_input,
    collect_row_counts,
    get_executed_plan,
    settings,
)


def test_skew_aware_join_balances_partitions_and_preserves_rows(spark):
    df = spark.range(30_000).withColumn("key", expr("IF(id % 3 = 0, 0, id % 5000)"))
    counts_df = tables.store(
        df.groupBy("key").agg(count("*").alias("uses")).filter("key <> 7")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = tables.skew_aware_join(df, counts_df, ["key"], ["id"], "left")
        partition_sizes = collect_row_counts(joined_df, spark_partition_id())
        assert collect_row_counts(joined_df, "id", "uses") == collect_row_counts(
            df.join(counts_df, "key", "left"), "id", "uses"
        )
    assert max(partition_sizes.values()) < 1.5 * 30_000 / len(partition_sizes)


@pytest.mark.parametrize("n_rows", [0, 300])
def test_join_does_not_shuffle_bucketed_table(spark, n_rows):
    df = spark.range(n_rows).withColumn("key", expr("nullif(id % 50, 7)"))
    counts_df = df.groupBy("key").count()
    tables_before = spark.catalog.listTables()
    bucketed_df = tables.store(counts_df, grouped_by=["key"])
    assert spark.catalog.listTables() == tables_before
    assert collect_row_counts(bucketed_df, "*") == collect_row_counts(counts_df, "*")
    assert len(bucketed_df.inputFiles()) <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    with simulate_large_input(spark):
        joined_df = df.join(bucketed_df, "key", "left")
        assert get_executed_plan(joined_df).count("Exchange") <= 1
        assert collect_row_counts(joined_df, "*") == collect_row_counts(
            df.join(counts_df, "key", "left"), "*"
        )


def test_selects_most_frequent_keys_within_byte_budget(spark):
    counts_df = spark.range(1, 1001).select(
        lit("abcd").alias("word"), col("id").alias("uses")
    )
    frequencies = sorted(
        row.uses for row in tables.select_hot_keys(counts_df, 20 * 300).collect()
    )
    assert 200 < len(frequencies) <= 300
    assert frequencies == list(range(1001 - len(frequencies), 1001))
    assert tables.select_hot_keys(counts_df, 20 * 1000).count() == 1000
