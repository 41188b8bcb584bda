"""Tests for word splitting and hashing against a pure Python reference."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tracemend.llm.words import Words

_FRAGMENTS = [*"ab \t\n\x0b\x00\xa0é😀", "abcdefgh", "aaaaaaaa"]
_TEXTS = st.lists(st.sampled_from(_FRAGMENTS), max_size=20).map("".join)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(_TEXTS, max_size=8))
def test_hashes_match_if_and_only_if_words_are_equal(texts):
    words = Words(pa.array(texts, pa.string()))
    word_hash_pairs = {
        pair
        for text, (start, end) in zip(texts, pairwise(words.bounds), strict=True)
        for pair in zip(brute_force.words(text), words.hashes[start:end], strict=True)
    }
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len(set(dict(word_hash_pairs).values()))
    )
