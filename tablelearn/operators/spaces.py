"""Parameter spaces for sequential search: ranges, choices, lists and nested groups.

A space is written as the parameters themselves, with a ``Range`` or a list of
choices in place of every value. A dictionary is a group of parameters, and a
tuple is a list-valued parameter with a space for each element::

    {"optimizer": {"name": ["sgd", "adam"], "lr": Range(1e-4, 1.0, log=True)},
     "hidden_units": (Range(16, 256, integer=True), [0, 32, 64])}

Points of a space are vectors in the unit cube, where distances make sense.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Row


@dataclass(frozen=True)
class Range:
    """Numbers from ``lo`` to ``hi``, evenly spread or, with ``log``, evenly over their orders of magnitude."""

    lo: float
    hi: float
    log: bool = False
    integer: bool = False

    size = 1

    def place(self, value: float) -> list[float]:
        lo, hi, at = (math.log(v) if self.log else float(v) for v in (self.lo, self.hi, min(max(value, self.lo), self.hi)))
        return [(at - lo) / (hi - lo) if hi > lo else 0.0]

    def value(self, x: np.ndarray) -> float | int:
        lo, hi = (math.log(v) if self.log else float(v) for v in (self.lo, self.hi))
        at = lo + min(max(float(x[0]), 0.0), 1.0) * (hi - lo)
        found = min(max(math.exp(at) if self.log else at, self.lo), self.hi)
        return min(max(round(found), math.ceil(self.lo)), math.floor(self.hi)) if self.integer else found


class Choices:
    """One of several values. Numbers, and lists of them, lie on a line in their given order; other values are equally far apart."""

    def __init__(self, values: Sequence[Any]) -> None:
        if not values:
            raise ValueError("a parameter needs at least one choice")
        self.values = list(values)
        self.ordered = all(isinstance(v, (int, float, list, tuple)) and not isinstance(v, bool) for v in self.values)
        self.size = 1 if self.ordered else len(self.values)

    def place(self, value: Any) -> list[float]:
        if self.ordered:
            return [self.values.index(value) / max(1, len(self.values) - 1)]
        return [float(v == value) for v in self.values]

    def value(self, x: np.ndarray) -> Any:
        return self.values[round(float(np.clip(x[0], 0, 1)) * (len(self.values) - 1)) if self.ordered else int(np.argmax(x))]


class Space:
    """A space written as above; ``vector`` and ``params`` convert its points."""

    def __init__(self, shape: Any) -> None:
        self.shape = shape
        self.leaves = list(self._leaves(shape))
        self.size = sum(leaf.size for leaf in self.leaves)

    def _leaves(self, shape: Any) -> Iterator[Range | Choices]:
        if isinstance(shape, (dict, tuple)):
            for part in shape.values() if isinstance(shape, dict) else shape:
                yield from self._leaves(part)
        else:
            yield shape if isinstance(shape, Range) else Choices(shape)

    def vector(self, params: Any) -> np.ndarray:
        """The place of ``params``; a value that is no choice of its parameter is an error."""

        def values(shape: Any, given: Any) -> Iterator[Any]:
            if isinstance(shape, dict):
                for name, part in shape.items():
                    yield from values(part, given[name])
            elif isinstance(shape, tuple):
                for part, element in zip(shape, given, strict=True):
                    yield from values(part, element)
            else:
                yield given

        return np.array([x for leaf, value in zip(self.leaves, values(self.shape, params)) for x in leaf.place(value)], dtype=float)

    def params(self, vector: np.ndarray) -> Any:
        leaves, at = iter(self.leaves), 0

        def build(shape: Any) -> Any:
            nonlocal at
            if isinstance(shape, dict):
                return {name: build(part) for name, part in shape.items()}
            if isinstance(shape, tuple):
                return [build(part) for part in shape]
            leaf = next(leaves)
            at += leaf.size
            return leaf.value(vector[at - leaf.size: at])

        return build(self.shape)

    def whole(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector moved to the point that its parameters stand for."""
        return np.array([self.vector(self.params(v)) for v in vectors]).reshape(len(vectors), self.size)


def space_of_rows(rows: Sequence[Row]) -> Space:
    """The space that a table describes with one row per parameter."""

    def leaf(row: Row) -> Range | list:
        if row["dist"] == "choice":
            return [choice if row["kind"] == "string" else json.loads(choice) for choice in row["choices"]]
        return Range(row["lo"], row["hi"], row["dist"] == "exponential", row["kind"] == "int")

    return Space({row["param"]: leaf(row) for row in sorted(rows, key=lambda row: row["param"])})
