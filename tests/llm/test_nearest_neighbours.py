"""Tests for nearest-neighbour recall against brute force, exact scores and Hilbert indexing."""

import logging
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.support import sorted_rows
from tracemend.llm import jobs
from tracemend.llm.hilbert import hilbert_index
from tracemend.llm.nearest_neighbours import CurveSearchConfig, nearest_neighbours
from tracemend.operators.frames import create_local_dataframe


def make_vectors_df(spark, rows):
    df = create_local_dataframe(
        spark, list(rows), "vec_id bigint, embedding array<double>"
    )
    return df.selectExpr(
        "*", *(f"'x' AS {name}" for name in ("curve", "rank", "score", "page"))
    )


def recall(result_df, matrix) -> float:
    """Validate ranks and scores, and return recall@10 against a brute-force search."""
    neighbours_by_query, hits = defaultdict(list), []
    for query_id, rank, neighbour_id, score in sorted_rows(result_df):
        assert score == pytest.approx(
            np.linalg.norm(matrix[query_id] - matrix[neighbour_id]), rel=1e-12
        )
        neighbours_by_query[query_id].append((score, neighbour_id))
        assert rank == len(neighbours_by_query[query_id])
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(set(neighbours)) and len(neighbours) == 10
        ranked_ids = np.argsort(
            np.linalg.norm(matrix - matrix[query_id], axis=1), kind="stable"
        )
        hits.append(
            len(
                set(ranked_ids[ranked_ids != query_id][:10])
                & {row[1] for row in neighbours}
            )
        )
    return np.mean(hits) / 10


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors_job_reaches_90_percent_recall(spark, large_archive):
    embeddings_df = jobs.read_corpus(spark, large_archive, "embeddings")
    matrix = np.array(
        [row[1] for row in sorted_rows(embeddings_df, "vec_id", "embedding")]
    )
    result_df = jobs.nearest_vectors(spark, large_archive)
    assert {row[0] for row in sorted_rows(result_df)} == set(range(0, len(matrix), 100))
    assert recall(result_df, matrix) >= 0.9


def test_clustered_data_uses_narrow_windows_that_generalize_to_unsampled_queries(
    spark, caplog
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(200, 16)).repeat(30, axis=0) + rng.normal(
        0, 0.1, (6_000, 16)
    )
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    config = CurveSearchConfig(curves=4, sample_queries=100, page_rows=256)
    with caplog.at_level(logging.INFO, "tracemend"):
        result_df = nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 5 = 0"), search=config
        )
    assert result_df.count() == 12_000 and recall(result_df, matrix) >= 0.9
    [record] = [record for record in caplog.records if "windows reach" in record.msg]
    assert record.args[0] < 100


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (12, [1.0, 2.0]),
        (11, [1.0, -2.0]),
        (11, [1.0, -2.0]),
        (13, [4.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows]
    )
    result_df = nearest_neighbours(vectors_df, vectors_df.filter("vec_id <= 10"))
    assert sorted_rows(result_df) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, 3.0),
    ]


def test_distinguishes_close_vectors_far_from_origin(spark):
    matrix = 1e9 + np.random.default_rng(2).normal(size=(60, 4))
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    assert (
        recall(
            nearest_neighbours(
                vectors_df, vectors_df, search=CurveSearchConfig(recall=1)
            ),
            matrix,
        )
        == 1
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    result_df = nearest_neighbours(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows)
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )
