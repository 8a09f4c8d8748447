"""Array arithmetic as Spark column expressions.

Where the width is known, expressions are unrolled into plain arithmetic on
array elements so that they stay inside whole-stage code generation; lambda
forms are used where the width comes from the data. Unrolled forms read
elements with ``get``, which gives null past the end: the optimizer may
evaluate an expression before the filter that keeps only rows of the right
width, and such rows must not fail the query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS_STD = 1e-8


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_sum(c: Column | str) -> Column:
    return F.aggregate(col_of(c), F.lit(0.0), lambda acc, x: acc + x)


def dot(a: Column | str, b: Column | str) -> Column:
    return array_sum(F.zip_with(col_of(a), col_of(b), lambda x, y: x * y))


def dot_weights(features: Column | str, weights: Sequence[float], bias: float = 0.0) -> Column:
    """``features · weights + bias`` with literal weights, unrolled."""
    f = col_of(features)
    expr = F.lit(float(bias))
    for i, w in enumerate(weights):
        expr = expr + F.get(f, i) * F.lit(float(w))
    return expr


def standardize_literal(features: Column | str, means: Sequence[float], stds: Sequence[float],
                        eps: float = EPS_STD) -> Column:
    """``[(x_j - mean_j) / (std_j + eps)]`` with literal statistics, unrolled."""
    f = col_of(features)
    return F.array(*[(F.get(f, i) - F.lit(float(m))) / F.lit(float(s) + eps) for i, (m, s) in enumerate(zip(means, stds))])


def standardize_arrays(features: Column | str, means: Column | str, stds: Column | str,
                       eps: float = EPS_STD) -> Column:
    """The same with statistics held in array columns (for example after a join)."""
    centred = F.zip_with(col_of(features), col_of(means), lambda x, m: x - m)
    return F.zip_with(centred, col_of(stds), lambda d, s: d / (s + F.lit(eps)))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def clip(z: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(z, F.lit(lo)), F.lit(hi))


def pair_probability(p: Column) -> Column:
    """A binary probability ``p`` as the vector ``[1 - p, p]``."""
    return F.array(F.lit(1.0) - p, p)


def argmax_first(values: Column | str) -> Column:
    """Zero-based position of the largest element, the first one on a tie."""
    v = col_of(values)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def softmax(values: Column | str) -> Column:
    """Max-shifted softmax of an array."""
    v = col_of(values)
    m = F.array_max(v)
    ex = F.transform(v, lambda x: F.exp(x - m))
    total = array_sum(ex)
    return F.transform(ex, lambda x: x / total)
