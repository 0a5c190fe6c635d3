"""Solver for large sparse linear systems that keeps both the matrix and the unknowns distributed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrade.operators.groups import with_group_totals
from skillgrade.operators.joins import union_by_name
from skillgrade.sources.workspace import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

_MAX_PASSES = 1_000
_ENTRIES_PER_SLICE = 100_000
_VECTORS = (
    "degree",
    "diagonal",
    "margin",
    "solution",
    "residual",
    "direction",
    "direction_image",
)


def iterate_conjugate_gradient(
    entries: DataFrame, rhs: DataFrame
) -> Iterator[tuple[DataFrame, float]]:
    """Yield successive approximations of ``solution`` per ``unknown``, each with a bound on its maximum error.

    The matrix must be symmetric and strictly diagonally dominant. ``entries`` has the columns ``unknown``,
    ``other`` and ``value``, and ``rhs`` has ``unknown`` and ``value``. Duplicate coordinates are summed.
    Each solution is valid only until the iterator is advanced.

    Uses the Jacobi-preconditioned conjugate gradient method in the form of Chronopoulos and Gear (1989), whose
    inner products can all be computed while an iteration is written. Diagonal dominance bounds the error by the
    largest ratio of a row's residual to its dominance margin, so the caller can stop at a guaranteed tolerance.
    """
    matrix = materialize(
        entries.groupBy("unknown", "other").agg(F.sum("value").alias("value")), "matrix"
    )

    # Salt the entries of high-degree unknowns to avoid skew, and replicate the unknown's value for each salt.
    max_salt = f"bigint(degree) DIV {_ENTRIES_PER_SLICE}"
    off_diagonal = with_group_totals(
        matrix, ["other"], {"degree": F.count("*")}, ["unknown"]
    ).where("unknown != other")
    salted = off_diagonal.selectExpr(
        "unknown", "other", "value", f"pmod(xxhash64(unknown), {max_salt} + 1) AS slice"
    )
    couplings = materialize(salted, "couplings")
    row_terms = matrix.selectExpr(
        "unknown",
        "1D AS degree",
        "if(unknown = other, value, 0) AS diagonal",
        "if(unknown = other, value, -abs(value)) AS margin",
    )
    sums = [F.expr(f"coalesce(sum({name}), 0D) AS {name}") for name in _VECTORS]
    zeros = ("0D AS solution", "0D AS direction", "0D AS direction_image")
    initial_state = (
        union_by_name(
            [row_terms, rhs.selectExpr("unknown", "value AS residual", *zeros)]
        )
        .groupBy("unknown")
        .agg(*sums)
    )
    state = checkpoint = materialize(initial_state, "unknowns")

    prev_rho = prev_alpha = None
    for _ in range(_MAX_PASSES):
        preconditioned = state.selectExpr(
            "unknown AS other",
            "residual / diagonal AS scaled",
            f"explode(sequence(0, {max_salt})) AS slice",
        )
        products = couplings.join(preconditioned, ["other", "slice"]).selectExpr(
            "unknown", "value * scaled AS image"
        )
        terms = union_by_name(
            [state.selectExpr("unknown", *_VECTORS, "residual AS image"), products]
        )
        state, metrics = materialize_with_metrics(
            terms.groupBy("unknown").agg(*sums, F.expr("sum(image) AS image")),
            "unknowns",
            fit=F.expr("sum(residual * residual / diagonal)"),
            curvature=F.expr("sum(image * residual / diagonal)"),
            error=F.expr("coalesce(max(abs(residual) / margin), 0D)"),
        )
        drop_materialized(checkpoint)
        checkpoint = state
        yield state.select("unknown", "solution"), metrics["error"]

        rho = metrics["fit"]
        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (
            metrics["curvature"] - (beta * rho / prev_alpha if prev_alpha else 0.0)
        )
        prev_rho, prev_alpha = rho, alpha
        state = state.withColumns(
            {
                "direction": F.expr("residual / diagonal") + beta * F.col("direction"),
                "direction_image": F.col("image") + beta * F.col("direction_image"),
            }
        ).withColumns(
            {
                "solution": F.col("solution") + alpha * F.col("direction"),
                "residual": F.col("residual") - alpha * F.col("direction_image"),
            }
        )
    raise ArithmeticError(f"no close enough solution after {_MAX_PASSES} passes")
