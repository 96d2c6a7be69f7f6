"""Tests for warehouse tables under write failures and batch replays."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from platewise.session import run_concurrently
from platewise.sources.storage import CHECKPOINT_DIR_KEY, scratch_folder
from platewise.sources.warehouse import Table, Warehouse
from tests.samples import make_listing
from tests.support import make_table, values, write_rows


def summed(rows):
    return rows.groupBy("id").agg(F.sum("amount").alias("amount"))


def make_unit_amounts(spark, count: int):
    return spark.range(count).withColumn("amount", F.lit(1))


def test_failed_write_preserves_last_committed_version(spark, warehouse):
    table = warehouse.table("totals", summed)
    table.merge(make_unit_amounts(spark, 2))
    failing_df = make_unit_amounts(spark, 50).filter(
        F.assert_true(F.col("id") < 40).isNull()
    )
    for write in (table.replace, table.append, table.merge):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert values(table.read(), "id", "amount") == [(0, 1), (1, 1)]

    table.merge(make_unit_amounts(spark, 1))
    assert values(table.read(), "id", "amount") == [(0, 2), (1, 1)]


def test_batch_merge_is_idempotent_before_and_after_compaction(spark, tmp_path):
    def reopen_table() -> Table:
        return Table(spark, str(tmp_path / "totals"), summed, compact_after=2)

    for batch_id in (0, 0, 1, 2, 2, 1, 3):
        reopen_table().merge(make_unit_amounts(spark, batch_id + 1), batch_id)
    assert values(reopen_table().read(), "id", "amount") == [
        (0, 4),
        (1, 3),
        (2, 2),
        (3, 1),
    ]
    assert len(reopen_table().superseded()) == 3


def test_appended_batches_are_compacted_into_fewer_files(spark, tmp_path):
    table = Table(spark, str(tmp_path / "log"), compact_after=2)
    for batch_id in [*range(10), 9, 3]:
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert values(table.read(), "id") == list(range(10))
    assert len(table.read().inputFiles()) == 2


def test_compaction_preserves_group_replacements(spark, tmp_path):
    table = Table(spark, str(tmp_path / "groups"), compact_after=2)
    table.replace(make_unit_amounts(spark, 3))
    for group_id, amount in ((0, 2), (1, None), (0, 3), (0, 4), (0, 5), (0, 6)):
        keys_df = spark.range(group_id, group_id + 1, numPartitions=1)
        table.replace_groups(
            keys_df.withColumn("amount", F.lit(amount).cast("int")).dropna(), keys_df
        )
    assert values(table.read(), "id", "amount") == [(0, 6), (2, 1)]


def test_group_is_preserved_when_its_replacement_triggers_compaction(
    spark, tmp_path, monkeypatch
):
    descending_uuids = (SimpleNamespace(hex=digit * 32) for digit in "fedcba9876")
    monkeypatch.setattr(
        "platewise.sources.warehouse.uuid4", lambda: next(descending_uuids)
    )
    table = Table(spark, str(tmp_path / "groups"), compact_after=1)
    table.replace(make_unit_amounts(spark, 2))
    table.replace_groups(spark.range(1).withColumn("amount", F.lit(7)), spark.range(1))
    assert values(table.read(), "id", "amount") == [(0, 7), (1, 1)]


def test_replace_groups_matches_null_keys(spark, warehouse):
    df = make_unit_amounts(spark, 2).withColumn("id", F.nullif("id", F.lit(0)))
    table = warehouse.table("groups")
    null_key_df = df.filter("id is null")
    table.replace(df)
    table.replace_groups(
        null_key_df.withColumn("amount", F.lit(7)), null_key_df.select("id")
    )
    assert values(table.read(), "amount") == [1, 7]


def test_reading_merged_batches_requires_merge_function_until_compacted(
    spark, warehouse
):
    table = warehouse.table("totals", summed)
    table.merge(make_unit_amounts(spark, 1))
    table.merge(make_unit_amounts(spark, 1))
    with pytest.raises(ValueError, match="merged batches"):
        warehouse.read("totals")
    table.compact()
    assert values(warehouse.read("totals"), "amount") == [2]


def test_replacing_table_does_not_affect_existing_readers(spark, warehouse):
    before_df = warehouse.replace("numbers", spark.range(3))
    after_df = warehouse.replace("numbers", before_df.filter("id > 0"))
    assert (values(before_df, "id"), values(after_df, "id")) == ([0, 1, 2], [1, 2])


def test_partitioned_table_preserves_column_types_even_when_empty(spark, warehouse):
    df = spark.range(2).withColumn("code", F.lit("007"))
    assert values(warehouse.replace("coded", df, ["code"]), "code") == ["007", "007"]
    empty_df = warehouse.replace("coded", df.limit(0), ["code"])
    assert (empty_df.dtypes, empty_df.count()) == (df.dtypes, 0)


def test_read_falls_back_to_input_table_until_warehouse_table_exists(spark, tmp_path):
    write_rows(
        tmp_path / "in [1]" / "raw_restaurants.parquet",
        "raw_restaurants",
        [make_listing(name="outside")],
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "ware {house}"), str(tmp_path / "in [1]")
    )
    assert values(warehouse.read("raw_restaurants"), "name") == ["outside"]

    warehouse.replace(
        "raw_restaurants",
        make_table(spark, "raw_restaurants", [make_listing(name="inside")]),
    )
    assert values(warehouse.read("raw_restaurants"), "name") == ["inside"]
    with pytest.raises(FileNotFoundError):
        warehouse.read("unwritten")


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert Path(scratch_folder(spark, "trial")).parent == Path(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "trial")


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
