"""Tests that packing round-trips token IDs and uses about as few sequences as best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import row_multiset, documents, edge_case_rows
from tracemend.llm import jobs
from tracemend.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tracemend.llm.tokenizer import resolve_tokenizer_path
from tracemend.operators.frames import create_local_dataframe


def expected_pieces(rows, capacity):
    """Yield the expected (doc_id, piece, start, length, token ID bytes) for each piece."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            piece = token_ids[start : start + capacity]
            yield doc_id, start // capacity, start, len(piece), piece.tobytes()


def validate_and_count_sequences(packed_rows, capacity) -> int:
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_packed_sequences_job_lists_all_pieces_with_checksums(spark, small_archive):
    rows = list(row_multiset(jobs.read_corpus(spark, small_archive), "doc_id", "text"))
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 4096)
    ]
    actual = jobs.packed_sequences(spark, small_archive).collect()
    assert Counter(row[:5] for row in actual) == Counter(expected)
    baseline_count = brute_force.best_fit_decreasing(
        [row.length for row in actual], 4096
    )
    assert validate_and_count_sequences(actual, 4096) <= baseline_count + 1


def test_token_ids_round_trip_for_edge_case_rows(spark):
    rows = [*edge_case_rows(), (20, "a " * 255), (21, "a " * 256)]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), resolve_tokenizer_path(), 1, 256),
        256,
    )
    expected = list(expected_pieces(rows, 256))
    assert row_multiset(packed_df.drop("sequence_id", "offset")) == Counter(expected)
    validate_and_count_sequences(packed_df.collect(), 256)
    unpacked = Counter(
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, (start, end) in zip(
            sequence.doc_ids, pairwise([*sequence.offsets, 256])
        )
    )
    assert unpacked == Counter((piece[0], piece[4]) for piece in expected)


_rng = random.Random(1)


@pytest.mark.parametrize(
    "lengths",
    [
        [_rng.randint(1, 1000) for _ in range(3_000)],
        [min(1000, 1 + int(_rng.lognormvariate(5, 1))) for _ in range(4_000)]
        + [170] * 2_000,
        [1] * 20_000,
        [600, 500, 400, 300, 200],
    ],
    ids=["uniform", "skewed", "tiny", "exact fit"],
)
def test_sequence_count_is_within_one_percent_of_best_fit_decreasing(spark, lengths):
    rows = [(length, "mine", "old", "old") for length in lengths]
    pieces_df = create_local_dataframe(
        spark, rows, "length int, item string, sequence_id string, offset string"
    )
    packed_rows = pack_pieces(pieces_df, 1000).collect()
    assert Counter(row[:2] for row in packed_rows) == Counter(row[:2] for row in rows)
    baseline_count = brute_force.best_fit_decreasing(lengths, 1000)
    assert validate_and_count_sequences(packed_rows, 1000) <= 1.01 * baseline_count


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(create_local_dataframe(spark, [[5], [length]], "length int"), 10)


def test_empty_input_returns_no_sequences(spark):
    assert jobs.packing_list(documents(spark, [])).collect() == []
