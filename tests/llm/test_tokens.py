"""Tests for pre-tokenization and token counts against full-text encoding with `tokenizers`."""

import json
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import row_multiset, documents, edge_case_rows
from tracemend.llm import jobs
from tracemend.llm.token_counts import count_tokens
from tracemend.llm.tokenizer import PreTokenizer, resolve_tokenizer_path

_FRAGMENTS = [
    *"aZéÉßµÿİΣ'.,!-_<|>[7 \t\n\r\x0b\x1c\x85\xa0 ̸́=日😀\x00",
    *(
        "word",
        "It",
        "'s",
        "'LL",
        "...",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
_TEXTS = st.lists(st.sampled_from(_FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=20
)


@cache
def both(name: str = "word_bpe_49k.json") -> tuple[Tokenizer, PreTokenizer]:
    definition = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(definition), PreTokenizer(definition)


def expected_counts(rows) -> Counter:
    texts = [text or "" for _, text in rows]
    encodings = both()[0].encode_batch(texts, add_special_tokens=False)
    return Counter(
        (doc_id, len(text.encode()), len(encoding))
        for (doc_id, _), text, encoding in zip(rows, texts, encodings)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=800, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(_TEXTS, max_size=6))
def test_pre_token_ids_match_full_text_encoding(name, texts):
    reference_tokenizer, pre_tokenizer = both(name)
    pre_tokens, bounds = pre_tokenizer.cut(pa.array(texts, pa.string()))
    encoded = pre_tokenizer.encode_all(pre_tokens.dictionary_decode()).to_pylist()
    for text, start, end in zip(texts, bounds[:-1], bounds[1:], strict=True):
        token_ids = np.frombuffer(b"".join(encoded[start:end]), np.uint32).tolist()
        assert (
            token_ids == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_rejects_tokenizer_that_merges_across_words():
    definition = json.loads(Path(resolve_tokenizer_path()).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="independently"):
        PreTokenizer(json.dumps(definition | {"pre_tokenizer": None}))


def test_token_counts_job_matches_reference_tokenizer(spark, medium_archive):
    rows = list(row_multiset(jobs.read_corpus(spark, medium_archive), "doc_id", "text"))
    expected = Counter((*row, row[2] > 2048) for row in expected_counts(rows))
    assert row_multiset(jobs.token_counts(spark, medium_archive)) == expected


@pytest.mark.parametrize("broadcast_rows", [0, 50, 10**6])
def test_edge_case_counts_are_independent_of_broadcast_limit(spark, broadcast_rows):
    rows = [
        *edge_case_rows(),
        (20, "a<|endoftext|>b " + "".join(_FRAGMENTS)),
        (21, "x" * 5_000),
    ]
    result_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(), broadcast_rows
    )
    assert row_multiset(result_df) == expected_counts(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_tokens(spark, rows):
    assert row_multiset(
        count_tokens(documents(spark, rows), resolve_tokenizer_path())
    ) == expected_counts(rows)
