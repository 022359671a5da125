"""Small linear algebra on array columns: 3-vectors as array<double>, 3x3 cells as
array<array<double>> whose rows are lattice vectors.

All of it is expressed with higher-order array functions so it runs in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from simlake.functions.text import col


def norm(v: Column) -> Column:
    """Euclidean norm of an array<double>."""
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def sub(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x - y)


def max_abs(v: Column) -> Column:
    """Largest absolute value of an array<double> (NULL for an empty or NULL array)."""
    return F.array_max(F.transform(v, lambda x: F.abs(x)))


def max_abs_component(rows: str | Column) -> Column:
    """Largest absolute component over an array of vectors."""
    return F.array_max(F.transform(col(rows), lambda r: max_abs(r)))


def max_row_norm(rows: str | Column) -> Column:
    """Largest Euclidean norm over an array of vectors."""
    return F.array_max(F.transform(col(rows), lambda r: norm(r)))


def vector_sum(rows: str | Column) -> Column:
    """Sum of an array of 3-vectors."""
    r = col(rows)

    def axis(k):
        return F.aggregate(r, F.lit(0.0), lambda acc, v: acc + v[k])

    return F.array(*[axis(k) for k in range(3)])


def matrix_diff_max(a: Column, b: Column) -> Column:
    """Largest absolute element difference of two equally shaped matrices."""
    return F.array_max(F.zip_with(a, b, lambda ra, rb: max_abs(sub(ra, rb))))


def det3(m: str | Column) -> Column:
    m = col(m)
    a, b, c = m[0], m[1], m[2]
    return (a[0] * (b[1] * c[2] - b[2] * c[1])
            - a[1] * (b[0] * c[2] - b[2] * c[0])
            + a[2] * (b[0] * c[1] - b[1] * c[0]))


def inverse3(m: str | Column) -> Column:
    """Inverse of a 3x3 matrix by cofactors; NULL entries for a singular matrix (the
    caller checks the determinant against its own tolerance)."""
    m = col(m)
    a, b, c = m[0], m[1], m[2]
    d = det3(m)

    def q(x):
        return F.try_divide(x, d)

    return F.array(
        F.array(q(b[1] * c[2] - b[2] * c[1]), q(a[2] * c[1] - a[1] * c[2]), q(a[1] * b[2] - a[2] * b[1])),
        F.array(q(b[2] * c[0] - b[0] * c[2]), q(a[0] * c[2] - a[2] * c[0]), q(a[2] * b[0] - a[0] * b[2])),
        F.array(q(b[0] * c[1] - b[1] * c[0]), q(a[1] * c[0] - a[0] * c[1]), q(a[0] * b[1] - a[1] * b[0])),
    )


def row_times_matrix(v: Column, m: Column) -> Column:
    """Row vector times 3x3 matrix: sum_i v[i] * m[i][j]."""
    return F.array(*[v[0] * m[0][j] + v[1] * m[1][j] + v[2] * m[2][j] for j in range(3)])


def rows_times_matrix(rows: str | Column, m: str | Column) -> Column:
    mm = col(m)
    return F.transform(col(rows), lambda v: row_times_matrix(v, mm))


def scale_rows(rows: str | Column, s: Column) -> Column:
    return F.transform(col(rows), lambda r: F.transform(r, lambda x: x * s))


def angle_deg(a: Column, b: Column) -> Column:
    """Angle between two vectors in degrees, clamped against rounding outside [-1, 1]."""
    cos = F.try_divide(dot(a, b), norm(a) * norm(b))
    cos = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cos))
    return F.acos(cos) * F.lit(180.0 / math.pi)
