"""Activations of array columns and their derivatives written from the outputs.

``relu_grad`` is 1 where the output is non-zero, ``sigmoid_grad`` and
``softmax_grad`` are ``f(1 - f)``; for softmax that is only the diagonal of
its Jacobian, which is what an elementwise update needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelearn.functions.arrays import softmax as _softmax


def relu(x: Column) -> Column:
    return F.transform(x, lambda v: F.greatest(v, F.lit(0.0)))


def sigmoid(x: Column) -> Column:
    return F.transform(x, lambda v: F.lit(1.0) / (F.lit(1.0) + F.exp(-v)))


def softmax(x: Column) -> Column:
    return _softmax(x)


def relu_grad(f: Column) -> Column:
    return F.transform(f, lambda v: F.when(v != 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def sigmoid_grad(f: Column) -> Column:
    return F.transform(f, lambda v: v * (F.lit(1.0) - v))


def softmax_grad(f: Column) -> Column:
    return F.transform(f, lambda v: v * (F.lit(1.0) - v))


ACTIVATIONS = {"relu": (relu, relu_grad), "sigmoid": (sigmoid, sigmoid_grad), "softmax": (softmax, softmax_grad)}
