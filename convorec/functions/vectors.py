"""Vector column expressions: norms, unit vectors, dot products, anomaly rules.

All arithmetic is done in double inside higher-order functions, so it stays
in the JVM and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vector length of the message vector store.
DIMENSION = 64
# A vector whose Euclidean norm is strictly below this is treated as empty.
EMPTY_NORM = 1e-6


def l2_norm(vec: Column) -> Column:
    """Euclidean norm in double; null for a null array, NaN/inf propagate."""
    return F.sqrt(
        F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    )


def scale_to_unit(vec: Column, norm: Column) -> Column:
    """Divide element-wise by norm and return floats.

    A zero norm keeps the (zero) input; a NaN or infinite norm gives all NaN,
    so malformed vectors stay recognisable.
    """
    nan_vec = F.transform(vec, lambda x: F.lit(float("nan")).cast("float"))
    return (
        F.when(vec.isNull(), F.lit(None))
        .when(F.isnan(norm) | (norm == float("inf")), nan_vec)
        .when(norm == 0, vec)
        .otherwise(F.transform(vec, lambda x: (x.cast("double") / norm).cast("float")))
    )


def has_non_finite(vec: Column) -> Column:
    """True when any element is NaN or +/-infinity."""
    return F.exists(vec, lambda x: F.isnan(x) | (F.abs(x) == float("inf")))


def anomaly_reason(vec: Column, norm: Column, dim: int = DIMENSION) -> Column:
    """First failing rule among null, wrong length, non-finite and empty; else null."""
    return (
        F.when(vec.isNull(), F.lit("null"))
        .when(F.size(vec) != dim, F.lit("length"))
        .when(has_non_finite(vec), F.lit("non_finite"))
        .when(norm < EMPTY_NORM, F.lit("empty"))
    )


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length float arrays, in double."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )
