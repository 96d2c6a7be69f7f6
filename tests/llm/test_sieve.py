from collections import Counter

import pytest
from pyspark.sql import functions as F

from platewise.llm import sieve
from platewise.llm.sieve import join_sparse, split_by_bloom_filter
from platewise.operators import keyed
from platewise.sources.storage import checkpoint
from tests.llm.support import make_documents_with_ids, get_shuffled_columns, table


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "blocks", [1, sieve.BLOCKS], ids=["full filter", "sparse filter"]
)
def test_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, how, blocks
):
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(sieve, "BLOCKS", blocks)
    doc_ids = [None, None, 3, 4, -(2**63), 2**63 - 1, *range(900)]
    join_keys = {None, -(2**63), *range(0, 1500, 3)}
    docs_df = make_documents_with_ids(spark, [(doc_id, "text") for doc_id in doc_ids])
    joined_df = join_sparse(
        docs_df,
        checkpoint(table(spark, zip(join_keys), "doc_id long")),
        ["doc_id"],
        how,
    )
    expected = Counter(
        doc_id for doc_id in doc_ids if (doc_id in join_keys) != (how == "left_anti")
    )
    assert (
        joined_df.columns == docs_df.columns
        and Counter(row.doc_id for row in joined_df.collect()) == expected
    )


def test_bloom_filter_prunes_most_unmatched_rows_before_shuffle(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(sieve, "BLOCKS", sieve.BLOCKS // 100)
    docs_df = spark.range(400_000).select(
        F.col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    keys_df = spark.range(0, 400_000, 10).toDF("doc_id")
    candidates_df, unmatched_df = split_by_bloom_filter(docs_df, keys_df, ["doc_id"])
    assert 40_000 <= candidates_df.count() == 400_000 - unmatched_df.count() < 41_000
    assert not get_shuffled_columns(candidates_df) and not get_shuffled_columns(
        unmatched_df
    )
    assert "text" in get_shuffled_columns(join_sparse(docs_df, keys_df, ["doc_id"]))
