import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from platewise.llm.batches import bounded_ranges
from platewise.llm.words import ALPHANUMERIC, Words
from tests.llm.support import ascii_lower, split_on_whitespace

batches = st.lists(
    st.none() | st.text("aAb \t\n.é😀\x00\u00a0", max_size=60), max_size=6
)


def decode_words(words: Words) -> list[str]:
    return [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@given(batches)
@settings(deadline=None, database=None)
def test_split_matches_regex_tokenization(texts):
    sliced = pa.array(["cut off", *texts], pa.string())[1:]
    words = Words.split(sliced)
    assert decode_words(words) == [
        word for text in texts for word in split_on_whitespace(text)
    ]
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert words.joined(np.ones(len(words), bool)).to_pylist() == [
        " ".join(split_on_whitespace(text)) for text in texts
    ]
    normalized_words = [
        word
        for text in texts
        for word in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    ]
    assert (
        decode_words(Words.split(sliced, ALPHANUMERIC, lower=True)) == normalized_words
    )


def test_word_hash_depends_on_every_byte_but_not_on_context():
    distinct_words = {
        "a" * prefix_len + marker + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
        for marker in "b\x00"
    }
    ascending, descending = (
        Words.split(pa.array([" ".join(sorted(distinct_words, reverse=reverse))]))
        for reverse in (False, True)
    )
    assert len(set(ascending.hashes)) == len(distinct_words)
    assert ascending.hashes.tolist() == descending.hashes[::-1].tolist()


@given(st.lists(st.text("ab ", max_size=80), max_size=4), st.integers(1, 9))
@settings(deadline=None, database=None)
def test_window_hashes_match_iff_words_match(texts, width):
    tokenized_texts = [split_on_whitespace(text) for text in texts]
    windows = [
        tuple(words[start : start + width])
        for words in tokenized_texts
        for start in range(len(words) - width + 1)
    ]
    _, hashes = Words.split(pa.array(texts, pa.string())).windows(width)
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_bounded_ranges_cover_input_without_overlap():
    assert list(bounded_ranges(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(bounded_ranges(np.array([], int), 10)) == []
