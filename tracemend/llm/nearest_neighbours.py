"""Approximate nearest neighbour search using shifted Hilbert curves.

Vectors and queries are range-partitioned by their keys on several curves, which assigns each a
position on every curve. A query is compared with the vectors in a window around each of its
positions. Candidates from all curves are merged and ranked by exact distance.

The required window size depends on the data, so it is calibrated: a bounded sample of queries is
answered by brute force, and the window is sized to reach the target recall on that sample.
Clustered vectors get narrow windows. Unstructured vectors get wide ones, in which case the search
costs about as much as brute force but maintains its recall.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemend.llm.arrays import concat_ranges
from tracemend.llm.documents import with_exclusive_prefix_sums
from tracemend.llm.hilbert import Curves
from tracemend.operators.frames import create_local_dataframe
from tracemend.shipping import ship_package
from tracemend.sources.folders import Steps, materialize

_log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_CURVE_KEY_SCHEMA = "curve int, key bigint, twin bigint, is_row boolean, vec_id bigint"
_TILE_KEYS = ("curve", "page", "party")
_QUERIES_PER_GROUP = 256


@dataclass(frozen=True)
class CurveSearchConfig:
    """Configuration for the Hilbert curve search.

    The curves are fitted on at most ``sample_vectors`` vectors, and the window is calibrated on at
    most ``sample_queries`` queries. A task compares up to ``page_rows`` vectors with 256 queries at
    a time. Each curve requires its own shuffle of the vectors, so ``curves_at_once`` limits how
    many are on disk at the same time.
    """

    curves: int = 16
    curves_at_once: int = 4
    axes: int = 12
    recall: float = 0.95
    sample_vectors: int = 4_096
    sample_queries: int = 256
    page_rows: int = 2_048
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need vec_id and embedding columns; other columns are ignored. The result has
    query_id, rank (1-based), vec_id and score, the Euclidean distance in double precision. Ties are
    broken by lowest vec_id, and a query never matches its own id. Both inputs are filtered with
    ``filter_valid_vectors``. If either has no valid rows, the result is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    with Steps() as steps:
        vector_df = steps.keep(filter_valid_vectors(vectors))
        query_df = steps.keep(filter_valid_vectors(queries))
        if vector_df.isEmpty() or query_df.isEmpty():
            return _select_top_k(
                create_local_dataframe(spark, [], _CANDIDATE_SCHEMA), k
            )
        dim = vector_df.union(query_df).agg(F.max(F.size("embedding"))).first()[0]
        sample = _to_matrix(_sample(vector_df, search.sample_vectors), dim)
        curves = Curves.fit(sample, search.curves, search.axes, search.seed)
        positions = _compute_curve_positions(vector_df, query_df, curves, steps)
        ground_truth = exact_neighbours(
            vector_df, _sample(query_df, search.sample_queries), k
        )
        radius = max(
            2 * k, _calibrate_window_radius(ground_truth, positions, search.recall)
        )
        _log.info(
            "windows reach %d positions each way on %d curves", radius, len(curves)
        )
        candidate_dfs = []
        for start in range(0, len(curves), search.curves_at_once):
            batch_positions = positions.filter(
                F.col("curve").between(start, start + search.curves_at_once - 1)
            )
            candidates = _search_windows(
                vector_df, query_df, batch_positions, radius, k, search.page_rows
            )
            candidate_dfs.append(steps.keep(candidates))
        return materialize(
            _select_top_k(reduce(DataFrame.union, candidate_dfs).distinct(), k)
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero embedding with no null elements.

    Rows are deduplicated by id, keeping the embedding that sorts first. Embeddings may differ in
    length; shorter ones are zero-padded when compared.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    valid_vectors = vectors.select(F.col("vec_id").cast("bigint"), embedding).filter(
        is_valid
    )
    return valid_vectors.groupBy("vec_id").agg(F.min(embedding).alias("embedding"))


def exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int = 10) -> DataFrame:
    """Compute exact k-NN for a small query set in one scan of ``filter_valid_vectors`` output."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_local_knn(queries, pa.table(batch), k).to_batches()

    return _select_top_k(vectors.mapInArrow(scan, _CANDIDATE_SCHEMA), k)


def _sample(vectors: DataFrame, size: int) -> pa.Table:
    id_hash = F.xxhash64("vec_id")
    sampled = vectors.filter(F.pmod(id_hash, F.lit(vectors.count())) < 2 * size + 20)
    return sampled.orderBy(id_hash).limit(size).toArrow()


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _compute_curve_positions(
    vectors: DataFrame, queries: DataFrame, curves: Curves, steps: Steps
) -> DataFrame:
    """Count the vectors (``position``) and queries (``turn``) preceding each point on each curve.

    Duplicate vectors are adjacent, sorted by id after any identical queries, so those that win the
    tie-break are found first.
    """
    points = vectors.withColumn("is_row", F.lit(True)).union(
        queries.withColumn("is_row", F.lit(False))
    )
    hashed = points.withColumn("twin", F.xxhash64("embedding"))
    sort_columns = ["key", "twin", "is_row", "vec_id"]
    partitioned = steps.keep(
        hashed.mapInArrow(partial(_compute_curve_keys, curves), _CURVE_KEY_SCHEMA)
        .repartitionByRange("curve", *sort_columns)
        .withColumn("range", F.spark_partition_id())
    )
    is_row = F.col("is_row").cast("int")
    increments = {"position": is_row, "turn": 1 - is_row}
    positions = with_exclusive_prefix_sums(
        partitioned, increments, ["curve"], ["range"], sort_columns
    )
    return steps.keep(positions.select("curve", "is_row", "vec_id", *increments))


def _calibrate_window_radius(
    ground_truth: DataFrame, positions: DataFrame, recall: float
) -> int:
    """Return the smallest radius that covers a ``recall`` fraction of true pairs on some curve."""
    vectors = positions.filter("is_row").select("curve", "vec_id", "position")
    queries = positions.filter(~F.col("is_row")).select(
        "curve", F.col("vec_id").alias("query_id"), F.col("position").alias("centre")
    )
    pairs = ground_truth.join(queries, "query_id").join(vectors, ["curve", "vec_id"])
    distance = F.min(F.abs(F.col("position") - F.col("centre"))).alias("distance")
    distances = (
        pairs.groupBy("query_id", "vec_id")
        .agg(distance)
        .toArrow()["distance"]
        .to_numpy()
    )
    return int(np.quantile(distances, recall, method="higher")) if len(distances) else 0


def _search_windows(
    vectors: DataFrame,
    queries: DataFrame,
    positions: DataFrame,
    radius: int,
    k: int,
    page_rows: int,
) -> DataFrame:
    """Return the top ``k`` candidates from each page that overlaps a query's window.

    Consecutive queries on a curve form a group (``party``). A page is replicated once per group
    that needs it, so the search of a hot region is still spread across many tasks.
    """

    def page_index(offset: int):
        return F.floor(F.greatest(F.col("position") + offset, F.lit(0)) / page_rows)

    query_pages = positions.filter(~F.col("is_row")).select(
        "curve",
        F.explode(F.sequence(page_index(-radius), page_index(radius))).alias("page"),
        F.floor(F.col("turn") / _QUERIES_PER_GROUP).alias("party"),
        "vec_id",
        "position",
    )
    vector_pages = positions.filter("is_row").select(
        "curve", page_index(0).alias("page"), "vec_id", "position"
    )
    replicated_pages = vector_pages.join(
        query_pages.select(*_TILE_KEYS).distinct(), ["curve", "page"]
    )
    columns = [*_TILE_KEYS, "vec_id", "position", "embedding"]
    tile_queries = query_pages.join(queries, "vec_id").select(*columns).toDF(*columns)
    tile_vectors = (
        replicated_pages.join(vectors, "vec_id").select(*columns).toDF(*columns)
    )
    tiles = tile_queries.groupBy(*_TILE_KEYS).cogroup(tile_vectors.groupBy(*_TILE_KEYS))
    return tiles.applyInArrow(
        lambda group, page: _compute_local_knn(group, page, k, radius),
        _CANDIDATE_SCHEMA,
    )


def _to_matrix(vectors: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors["embedding"]).to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        vectors["embedding"]
    ).to_numpy()
    return matrix


def _compute_curve_keys(
    curves: Curves, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = _to_matrix(batch, len(curves.centre))
        passthrough = {name: batch[name] for name in ("twin", "is_row", "vec_id")}
        for curve in range(len(curves)):
            curve_ids = np.full(len(batch), curve, np.int32)
            yield pa.record_batch(
                {"curve": curve_ids, "key": curves.keys(matrix, curve), **passthrough}
            )


def _compute_local_knn(
    queries: pa.Table, vectors: pa.Table, k: int, radius: int | None = None
) -> pa.Table:
    """Return each query's ``k`` nearest vectors, optionally within ``radius`` curve positions.

    A single matrix product gives all squared distances up to rounding error. Exact distances are
    then computed for every vector that could be in the top ``k`` given that error.
    """
    tables = (queries, vectors)
    dim = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 0
        for table in tables
    )
    query_matrix, vector_matrix = (_to_matrix(table, dim) for table in tables)
    query_ids, vector_ids = (table["vec_id"].to_numpy() for table in tables)
    is_candidate = query_ids[:, None] != vector_ids
    if radius is not None:
        centres, positions = (table["position"].to_numpy() for table in tables)
        is_candidate &= np.abs(centres[:, None] - positions) <= radius
    sq_norm_sums = np.square(query_matrix).sum(axis=1)[:, None] + np.square(
        vector_matrix
    ).sum(axis=1)
    approx_sq_dists = sq_norm_sums - 2 * query_matrix @ vector_matrix.T
    max_error = sq_norm_sums * (4 * (dim + 2) * np.finfo(float).eps)
    upper_bounds = np.where(is_candidate, approx_sq_dists + max_error, np.inf)
    if len(vector_ids) > k:
        is_candidate &= (
            approx_sq_dists - max_error
            <= np.partition(upper_bounds, k - 1, axis=1)[:, k - 1, None]
        )
    query_indices, vector_indices = np.nonzero(is_candidate)
    sq_dists = [
        np.square(vector_matrix[mask] - query).sum(axis=1)
        for query, mask in zip(query_matrix, is_candidate)
    ]
    scores = np.sqrt(np.concatenate([[], *sq_dists]))
    order = np.lexsort((vector_ids[vector_indices], scores, query_indices))
    top_k = order[concat_ranges(0, is_candidate.sum(axis=1)) < k]
    return pa.table(
        {
            "query_id": query_ids[query_indices[top_k]],
            "vec_id": vector_ids[vector_indices[top_k]],
            "score": scores[top_k],
        }
    )
