"""Solve a sparse linear system stored as DataFrames, using the same algorithm at any scale.

The solver is restarted GCR, which minimizes the residual like GMRES. Its block Jacobi
preconditioner solves each block of unknowns exactly, one block per task. A single-block system
converges in one iteration; in larger systems the iterations only resolve coupling between blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemend.operators.skew import find_hot_keys, lookup_join
from tracemend.shipping import ship_package
from tracemend.sources.folders import Steps, materialize

_INITIAL_RESTART_LENGTH = 30


def solve(
    matrix: DataFrame, unknowns: DataFrame, tolerance: float = 1e-13
) -> DataFrame:
    """Solve Ax = b and return the name and value of each unknown.

    ``matrix`` has the columns row, column and coefficient, and ``unknowns`` has name, constant (b)
    and block. Each block must be nonsingular and small enough for a dense matrix. Iteration stops
    when ``abs(residual) <= tolerance * (1 + abs(value))`` for every unknown.
    """
    ship_package(matrix.sparkSession)
    with Steps() as steps:
        unknowns = steps.keep(
            unknowns.withColumn("id", F.monotonically_increasing_id())
        )
        entries = steps.keep(_index_matrix_entries(matrix, unknowns))
        hot_keys = find_hot_keys(entries, "column_id")
        empty_array = F.array().cast("array<double>")
        initial_cols = {
            "value": F.lit(0.0),
            "directions": empty_array,
            "images": empty_array,
        }
        state = unknowns.withColumnRenamed("constant", "residual").withColumns(
            initial_cols
        )
        exceeds_tolerance = F.abs("residual") > tolerance * (1 + F.abs("value"))
        basis_size, restart_length, checkpoint = 0, _INITIAL_RESTART_LENGTH, None
        while not state.filter(exceeds_tolerance).isEmpty():
            if basis_size == restart_length:
                # Double the cycle length on each restart to prevent stagnation.
                basis_size, restart_length = 0, 2 * restart_length
                state = state.withColumns(
                    {"directions": empty_array, "images": empty_array}
                )
            direction = steps.keep(_solve_blocks(state, entries))
            image = (
                lookup_join(
                    entries,
                    direction.toDF("column_id", "direction"),
                    "column_id",
                    hot=hot_keys,
                )
                .groupBy(F.col("row_id").alias("id"))
                .agg(F.sum(F.col("coefficient") * F.col("direction")).alias("image"))
            )
            prev_checkpoint, checkpoint = checkpoint, steps.keep(
                state.join(direction, "id").join(image, "id")
            )
            steps.release(prev_checkpoint, direction)
            state = _orthogonalize_and_step(checkpoint, basis_size)
            basis_size += 1
        return materialize(state.select("name", "value"))


def _index_matrix_entries(matrix: DataFrame, unknowns: DataFrame) -> DataFrame:
    entries = matrix
    for axis in ("row", "column"):
        index_lookup = unknowns.select("name", "id", "block").toDF(
            axis, f"{axis}_id", f"{axis}_block"
        )
        entries = lookup_join(
            entries, index_lookup, axis, how="inner", hot=find_hot_keys(matrix, axis)
        )
    return entries.drop("row", "column")


def _solve_blocks(state: DataFrame, entries: DataFrame) -> DataFrame:
    block_diagonal = entries.filter(F.col("row_block") == F.col("column_block"))
    residuals = state.select("block", "id", "residual").groupBy("block")
    blocks = residuals.cogroup(block_diagonal.groupBy("row_block"))
    return blocks.applyInArrow(_solve_block, "id bigint, direction double")


def _solve_block(unknowns: pa.Table, entries: pa.Table) -> pa.Table:
    unknowns = unknowns.sort_by("id")
    ids = unknowns["id"].to_numpy()
    indices = tuple(
        np.searchsorted(ids, entries[id_col].to_numpy())
        for id_col in ("row_id", "column_id")
    )
    dense_matrix = np.zeros((len(ids), len(ids)))
    np.add.at(dense_matrix, indices, entries["coefficient"].to_numpy())
    direction = np.linalg.solve(dense_matrix, unknowns["residual"].to_numpy())
    return pa.table({"id": ids, "direction": direction})


def _orthogonalize_and_step(state: DataFrame, basis_size: int) -> DataFrame:
    """Orthogonalize the new image (A * direction) and take the residual-minimizing step.

    Uses Gram-Schmidt against the ``basis_size`` stored images.
    """
    dot_products = [
        F.sum(F.col("image") * F.col("images")[i]) for i in range(basis_size)
    ]
    coeffs = F.lit(list(state.agg(*dot_products).first()) if basis_size else []).cast(
        "array<double>"
    )

    def orthogonalize(name: str) -> Column:
        projections = F.zip_with(
            f"{name}s", coeffs, lambda component, coeff: component * coeff
        )
        return F.aggregate(
            projections, F.col(name), lambda acc, projection: acc - projection
        )

    state = state.withColumns(
        {name: orthogonalize(name) for name in ("direction", "image")}
    )
    direction = F.col("direction")
    image = F.col("image")
    squared_norm, residual_dot = state.agg(
        F.sum(image * image), F.sum(image * F.col("residual"))
    ).first()
    return state.withColumns(
        {
            "value": F.col("value") + direction * (residual_dot / squared_norm),
            "residual": F.col("residual") - image * (residual_dot / squared_norm),
            "directions": F.array_append("directions", direction / squared_norm**0.5),
            "images": F.array_append("images", image / squared_norm**0.5),
        }
    ).drop("direction", "image")
