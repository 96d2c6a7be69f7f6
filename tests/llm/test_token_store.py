import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from platewise.llm.queries import stored_tokens
from platewise.llm.token_store import (
    BlockLayout,
    compress_block,
    decompress_block,
    read_chunk_index,
    read_token_store,
    write_token_store,
)
from platewise.llm.tokenization import Encoder, default_tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_key,
    documents,
    make_documents_with_ids,
    read_sample_column,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85\u00a0\u2003\u3000'aZ1.,!é日😀<",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_texts(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def read_stored_tokens(spark, path, **options) -> list[tuple]:
    rows = read_token_store(spark, str(path), **options).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        max_size=4,
    )
)
@example(texts=["\n\n", "a", "", "."])
@settings(max_examples=2000, deadline=None, database=None)
def test_piecewise_encoding_matches_full_text_encoding(both_encoders, texts):
    encoder, reference_tokenizer = both_encoders
    token_ids, token_counts = encoder.encode(pa.array(texts, pa.string()))
    expected = encode_texts(reference_tokenizer, texts)
    assert (token_ids.tolist(), token_counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
@settings(deadline=None, database=None)
def test_block_compression_round_trip(ids, plane_bits):
    planes = compress_block(
        np.array(ids, np.uint32), BlockLayout(plane_bits=plane_bits)
    )
    assert decompress_block(planes, len(ids), plane_bits).tolist() == ids


def test_query_matches_reference_tokenizer(spark, sample_data, library):
    encoded = [
        np.array([*ids, 2], "<u4")
        for ids in encode_texts(
            library, read_sample_column(sample_data, "documents", "text")
        )
    ]
    expected = list(
        zip(
            accumulate(map(len, encoded), initial=0),
            map(len, encoded),
            map(zlib.crc32, encoded),
        )
    )
    assert (
        collect_sorted_by_key(
            stored_tokens(spark, str(sample_data / "sf0.01")),
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == expected
    )


@pytest.mark.parametrize(
    "layout", [BlockLayout(block_ids=1000), BlockLayout(block_ids=37, plane_bits=1)]
)
def test_round_trip_over_many_shards_and_blocks(
    spark, configure, tmp_path, library, layout
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [*EDGE_CASE_TEXTS, *(f"text {i} " * i for i in range(40))]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    docs_df = with_conflicting_columns(make_documents_with_ids(spark, reversed(rows)))
    write_token_store(docs_df, str(tmp_path), 70_000, layout=layout)

    encoded = [
        [*ids, 70_000] for ids in encode_texts(library, (text for _, text in rows))
    ]
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, encoded), initial=0),
            encoded,
        )
    )
    assert read_stored_tokens(spark, tmp_path) == expected
    assert read_stored_tokens(spark, tmp_path, doc_ids=(5, 30)) == expected[8:34]
    blocks = collect_sorted_by_key(
        read_chunk_index(spark, str(tmp_path)), "start", "n_ids", "shard", key="start"
    )
    starts, sizes, shards = zip(*blocks)
    assert [*starts, sum(map(len, encoded))] == list(accumulate(sizes, initial=0))
    assert sum(size != layout.block_ids for size in sizes) <= len(set(shards)) > 1


def test_corrupt_block_raises_on_read(spark, tmp_path):
    write_token_store(documents(spark, ["some text"]), f"{tmp_path}/sound", 2)
    read_chunk_index(spark, f"{tmp_path}/sound").write.parquet(
        f"{tmp_path}/damaged/index"
    )
    # Simulate corruption by reversing the order of the planes.
    chunks_df = spark.read.parquet(f"{tmp_path}/sound/chunks").withColumn(
        "planes", F.reverse("planes")
    )
    chunks_df.write.parquet(f"{tmp_path}/damaged/chunks")
    with pytest.raises(PythonException, match="damaged"):
        read_stored_tokens(spark, tmp_path / "damaged")


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), 2)
    assert read_stored_tokens(spark, tmp_path) == []
