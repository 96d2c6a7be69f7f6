"""Tests that topic fitting assigns only a few review shards per task at any input size. All words are synthetic."""

from pyspark.sql import functions as F

from platewise.models import topics


def test_task_count_scales_with_shards_and_all_pairs_are_counted(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(topics, "WORDS_PER_SHARE", 60)
    words = F.array(*(F.concat(F.lit(letter), F.col("id") % 1_000) for letter in "abc"))

    pair_counts_df = topics._count_pairs_by_shard(
        spark.range(2_000).select(words.alias("words"))
    )

    by_task = pair_counts_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    task_stats = by_task.agg(
        F.count_distinct("share").alias("shares"), F.sum("count").alias("pairs")
    ).collect()
    assert (
        sum(task.shares for task in task_stats),
        sum(task.pairs for task in task_stats),
    ) == (100, 6_000)
    assert max(task.shares for task in task_stats) <= 3 * topics.SHARDS_PER_TASK
