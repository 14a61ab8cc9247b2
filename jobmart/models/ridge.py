"""Ridge regression on sparse binary features, solved to full precision for large vocabularies.

MLlib's exact solver is limited to 4096 features because it stores the normal equations as a dense
matrix. Here Spark aggregates only the non-zero entries, and the system is solved with the conjugate
gradient method.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from jobmart.functions.expressions import literal, aliased_exprs
from jobmart.operators.joins import fits_broadcast, lookup_join
from jobmart.workspace import checkpoint

INTERCEPT = "intercept"
MODEL_BYTES = 256 << 20
MAX_STEPS = 1000

_TOLERANCE = 1e-14

MatVec = Callable[[np.ndarray], np.ndarray]


def fit_ridge(df: DataFrame, penalty: float) -> DataFrame:
    """Regress `label` on `terms`; return each `term`, its row count (`rows`) and `coefficient`.

    Minimises the sum of squared errors with L2 regularisation of strength `penalty`. An unpenalised
    "intercept" term is added to every row. The model has one row per term and is solved in driver
    memory, so a `ValueError` is raised if its measured size exceeds `MODEL_BYTES`.
    """
    gram_entries = checkpoint(
        df.groupBy(*aliased_exprs(terms=f"array_prepend(terms, {literal(INTERCEPT)})"))
        .agg(*aliased_exprs(rows="count(*)", labels="sum(label)"))
        .selectExpr("*", "explode(terms) AS term")
        .selectExpr("*", "explode(terms) AS other")
        .groupBy("term", "other")
        .agg(*aliased_exprs(rows="sum(rows)", labels="sum(labels)"))
    )
    diagonal = gram_entries.filter("term = other").select("term", "rows", "labels")
    if not fits_broadcast(diagonal, MODEL_BYTES):
        raise ValueError(f"the distinct terms take more than {MODEL_BYTES} bytes")
    term_stats = diagonal.toArrow()
    l2_penalties = penalty * pc.not_equal(term_stats["term"], INTERCEPT).to_numpy()
    matvec = _make_matvec(gram_entries, term_stats["term"].combine_chunks())
    scale = term_stats["rows"].to_numpy() + l2_penalties
    coefficients = solve(
        lambda vector: matvec(vector) + l2_penalties * vector,
        target=term_stats["labels"].to_numpy(),
        rough_inverse=lambda vector: vector / scale,
    )
    coefficient_table = term_stats.drop_columns("labels").append_column(
        "coefficient", pa.array(coefficients)
    )
    return df.sparkSession.createDataFrame(coefficient_table)


def _make_matvec(gram_entries: DataFrame, terms: pa.Array) -> MatVec:
    """Build a matrix-vector product: in memory for a small matrix, else a Spark job per call."""

    def get_term_indices(names: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(names, terms).to_numpy()

    if fits_broadcast(gram_entries):
        matrix = gram_entries.toArrow()
        row = get_term_indices(matrix["term"])
        column = get_term_indices(matrix["other"])
        value = matrix["rows"]
        return lambda vector: np.bincount(
            row, value.to_numpy() * vector[column], len(terms)
        )

    def distributed_matvec(vector: np.ndarray) -> np.ndarray:
        vector_df = gram_entries.sparkSession.createDataFrame(
            pa.table({"other": terms, "factor": vector})
        )
        joined_df = lookup_join(gram_entries, vector_df, "other", ["term"])
        sums = (
            joined_df.groupBy("term")
            .agg(*aliased_exprs(value="sum(rows * factor)"))
            .toArrow()
        )
        return np.bincount(
            get_term_indices(sums["term"]), sums["value"].to_numpy(), len(terms)
        )

    return distributed_matvec


def solve(
    matvec: MatVec,
    target: np.ndarray,
    rough_inverse: MatVec,
    precision: float = _TOLERANCE,
) -> np.ndarray:
    """Solve `matvec(x) = target` by conjugate gradient, with `rough_inverse` as the preconditioner."""
    solution, residual = np.zeros(len(target)), target
    direction = rough_inverse(residual)
    error = initial_error = residual @ direction
    for _ in range(MAX_STEPS):
        if error <= initial_error * precision**2:
            return solution
        matvec_direction = matvec(direction)
        step_size = error / (direction @ matvec_direction)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_direction
        preconditioned = rough_inverse(residual)
        previous_error = error
        error = residual @ preconditioned
        direction = preconditioned + error / previous_error * direction
    raise ArithmeticError(f"the ridge equations did not converge in {MAX_STEPS} steps")
