"""Gradient descent over a table, sharded by row key.

A model is a flat parameter vector and an objective that, for a batch of rows,
returns the data part of its loss and gradient as sums; a penalty on the
parameters is added separately. Two execution modes share the objectives:

``local`` (default)
    Rows are cut into shards of at most 8,192 by a seeded hash of ``row_id``
    (never by partition order). Every shard runs ordinary mini-batch descent
    for an epoch, permuting its rows from a seed of (fit seed, epoch, shard);
    then the parameter vectors and update rule states are averaged, weighted
    by shard rows (parameter averaging; McDonald, Hall and Mann, 2010), and the
    next epoch starts from the average. This is so at every size: the number of
    tasks that the shards are dealt over decides where the averaging runs, in
    the task or on Spark, and not what comes out.

``synchronous``
    One exact full-table gradient per step, summed over partitions by Spark;
    the update rule runs on the driver. Objectives that sum over a batch use
    ``mean x batch_size``, so a step does not grow with the table.

The training table is cut from its lineage once (checkpoint in the shared
folder), so a lost executor recomputes nothing upstream. Batch losses are
written by the tasks next to the round outputs and read back as a table.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.session import cut_lineage, fresh_folder

# ---------------------------------------------------------------- update rules


class UpdateRule:
    """``theta <- theta - lr * u`` with ``u`` from the gradient and a state vector."""

    state_factor = 0

    def __init__(self, lr: float, **config):
        self.lr = float(lr)
        self.config = config

    def state_size(self, n: int) -> int:
        return self.state_factor * n

    def direction(self, g: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def step(self, theta: np.ndarray, g: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        u, state = self.direction(g, state)
        return theta - self.lr * u, state

    def _scaled(self, u: np.ndarray, squares: np.ndarray, out: np.ndarray) -> np.ndarray:
        """``lr * u / sqrt(squares + eps)`` in ``out``."""
        np.add(squares, float(self.config.get("eps", 1e-8)), out=out)
        np.sqrt(out, out=out)
        np.divide(u, out, out=out)
        out *= self.lr
        return out


UPDATE_RULES: dict[str, type[UpdateRule]] = {}


def register_update_rule(name: str) -> Callable[[type[UpdateRule]], type[UpdateRule]]:
    """Class decorator adding a user update rule under ``name``."""

    def wrap(cls: type[UpdateRule]) -> type[UpdateRule]:
        UPDATE_RULES[name] = cls
        return cls

    return wrap


@register_update_rule("sgd")
class SGD(UpdateRule):
    """Plain steps; with ``momentum`` m > 0, ``v <- m v + g``; ``nesterov`` applies
    that update twice and keeps the second result."""

    @property
    def state_factor(self) -> int:
        return 1 if self.config.get("momentum", 0.0) > 0.0 else 0

    def direction(self, g, state):
        m = float(self.config.get("momentum", 0.0))
        if m <= 0.0:
            return g, state
        v = m * state + g
        if self.config.get("nesterov", False):
            v = m * v + g
        return v, v

    def advance(self, theta, g, state):
        """``step`` in place on some of the parameters; ``state`` holds a row of them for every kind of state."""
        m = float(self.config.get("momentum", 0.0))
        if m > 0.0:
            velocity = state[..., 0, :]
            for _ in range(2 if self.config.get("nesterov", False) else 1):
                velocity *= m
                velocity += g
            g = velocity
        theta -= self.lr * g


@register_update_rule("momentum")
class Momentum(SGD):
    """SGD with momentum 0.9 unless configured otherwise."""

    def __init__(self, lr: float, **config):
        config.setdefault("momentum", 0.9)
        super().__init__(lr, **config)


@register_update_rule("nesterov")
class Nesterov(SGD):
    def __init__(self, lr: float, **config):
        config.setdefault("momentum", 0.9)
        config["nesterov"] = True
        super().__init__(lr, **config)


@register_update_rule("rmsprop")
class RMSProp(UpdateRule):
    """``c <- r c + (1 - r) g^2``, ``u = g / sqrt(c + eps)``."""

    state_factor = 1

    def direction(self, g, state):
        rate = float(self.config.get("decay_rate", 0.9))
        eps = float(self.config.get("eps", 1e-8))
        c = rate * state + (1.0 - rate) * g * g
        return g / np.sqrt(c + eps), c

    def advance(self, theta, g, state):
        rate = float(self.config.get("decay_rate", 0.9))
        square = (1.0 - rate) * g
        square *= g
        c = state[..., 0, :]
        c *= rate
        c += square
        theta -= self._scaled(g, c, square)


@register_update_rule("adam")
class Adam(UpdateRule):
    """``m <- b1 m + (1 - b1) g``, ``v <- b2 v + (1 - b2) g^2``, ``u = m / sqrt(v + eps)``
    (no bias correction)."""

    state_factor = 2

    def direction(self, g, state):
        b1 = float(self.config.get("beta1", 0.9))
        b2 = float(self.config.get("beta2", 0.999))
        eps = float(self.config.get("eps", 1e-8))
        n = g.shape[-1]
        m = b1 * state[..., :n] + (1.0 - b1) * g
        v = b2 * state[..., n:] + (1.0 - b2) * g * g
        return m / np.sqrt(v + eps), np.concatenate([m, v], axis=-1)

    def advance(self, theta, g, state):
        b1 = float(self.config.get("beta1", 0.9))
        b2 = float(self.config.get("beta2", 0.999))
        m, v = state[..., 0, :], state[..., 1, :]
        part = (1.0 - b1) * g
        m *= b1
        m += part
        np.multiply(1.0 - b2, g, out=part)
        part *= g
        v *= b2
        v += part
        theta -= self._scaled(m, v, part)


_OWN_RULES = tuple(UPDATE_RULES.values())


def make_update_rule(name: str, lr: float, **config) -> UpdateRule:
    if name not in UPDATE_RULES:
        raise ValueError(f"unknown update rule {name!r}; known: {sorted(UPDATE_RULES)}")
    return UPDATE_RULES[name](lr, **config)


# ---------------------------------------------------------------- objectives


class Objective:
    """Loss and gradient of a model with flat parameters.

    ``reduce`` says how batch sums become a step: ``mean`` divides by the batch
    rows, ``sum`` keeps the sums, ``violators`` divides by ``count`` (rows that
    contribute; none gives a zero data term).

    A class that sets ``joint`` itself also takes many fits at once: parameters, rows
    and ``lb`` then have a leading dimension, and so have its losses and gradients. Where
    ``with_loss`` is off nobody reads the loss, and an objective may return 0.0 for it.
    """

    reduce = "mean"
    joint = False
    with_loss = True

    def setup(self, width: int, y_width: int) -> None:
        self.width = width
        self.y_width = y_width

    def init(self, rng: np.random.Generator) -> np.ndarray:
        raise NotImplementedError

    def prepare(self, x: np.ndarray) -> np.ndarray:
        """Per-task transformation of a shard's feature matrix (kernel values, for one)."""
        return x

    def data_terms(self, theta: np.ndarray, x: np.ndarray, y: np.ndarray, scale_rows: int
                   ) -> tuple[float, np.ndarray, float]:
        """``(loss sum, gradient sum, count)`` of a batch."""
        raise NotImplementedError

    def penalty(self, theta: np.ndarray) -> tuple[float, np.ndarray | float]:
        """Loss and gradient of the penalty; a gradient of 0.0 stands for none."""
        return 0.0, 0.0


class CustomObjective(Objective):
    """A user's model: ``init(rng, width) -> theta`` and
    ``terms(theta, x, y) -> (loss sum, gradient sum)`` over a batch, with an
    optional ``penalty(theta) -> (loss, gradient)``; steps use batch means."""

    reduce = "mean"

    def __init__(self, init, terms, penalty=None):
        self._init = init
        self._terms = terms
        self._penalty = penalty

    def init(self, rng):
        return np.asarray(self._init(rng, self.width), dtype=np.float64)

    def data_terms(self, theta, x, y, scale_rows):
        loss, grad = self._terms(theta, x, y)
        return float(loss), np.asarray(grad, dtype=np.float64), x.shape[0]

    def penalty(self, theta):
        if self._penalty is None:
            return 0.0, np.zeros_like(theta)
        loss, grad = self._penalty(theta)
        return float(loss), np.asarray(grad, dtype=np.float64)


def batch_step(objective: Objective, theta: np.ndarray, x: np.ndarray, y: np.ndarray
               ) -> tuple[float, np.ndarray]:
    """Loss and gradient of one mini-batch, as the objective defines a step."""
    rows = x.shape[-2]
    loss_sum, grad_sum, count = objective.data_terms(theta, x, y, rows)
    if objective.reduce == "mean":
        loss, grad = loss_sum / rows, grad_sum / rows
    elif objective.reduce == "sum":
        loss, grad = loss_sum, grad_sum
    else:
        loss, grad = (loss_sum / count, grad_sum / count) if count > 0 else (0.0, np.zeros_like(theta))
    p_loss, p_grad = objective.penalty(theta)
    return loss + p_loss, grad + p_grad if np.ndim(p_grad) else grad


# ---------------------------------------------------------------- tasks

_MANY_SCHEMA = "candidate int, kind string, shard int, epoch int, step int, rows long, loss double, vec array<double>"
_ROUND_SCHEMA = "kind string, shard int, epoch int, step int, rows long, loss double, vec array<double>"


def _to_matrix(col: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in col.to_numpy()]) if len(col) else np.zeros((0, 0))


def _labels(col: pd.Series) -> np.ndarray:
    first = col.iloc[0] if len(col) else None
    if first is not None and hasattr(first, "__len__"):
        return _to_matrix(col)
    return col.to_numpy(dtype=np.float64).reshape(-1, 1)


def _shard_rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    frames = list(batches)
    if not frames:
        return
    pdf = pd.concat(frames, ignore_index=True)
    for shard, part in pdf.groupby("__shard", sort=True):
        part = part.sort_values("row_id", kind="mergesort")
        yield int(shard), _to_matrix(part["features"]), _labels(part["y"])


@dataclass
class _TaskRows:
    """The rows of a task by shard, and each shard's number, first row and number of rows."""

    x: np.ndarray
    y: np.ndarray
    shards: list[tuple[int, int, int]]

    @classmethod
    def of(cls, table: pa.Table, width: int) -> _TaskRows:
        order = pc.sort_indices(table, [("__shard", "ascending"), ("row_id", "ascending")]).to_numpy()
        numbers, firsts, sizes = np.unique(table.column("__shard").to_numpy()[order], return_index=True, return_counts=True)
        x, y = (_cells(table.column(name)) for name in ("features", "y"))
        return cls(x.reshape(-1, width)[order], y.reshape(len(order), -1)[order], list(zip(numbers.tolist(), firsts.tolist(), sizes.tolist())))


def _cells(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return (flat.flatten() if pa.types.is_list(flat.type) else flat).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)


def _train_epoch(together: Callable[[int], tuple[Objective, UpdateRule]], start: np.ndarray, width: int, rows: _TaskRows,
                 shards: list[tuple[int, int, int]], epoch: int, batch_size: int, seeds: list[int], losses: list | None) -> np.ndarray:
    """An epoch of mini-batch descent of every fit on each of ``shards``, all in step.

    Every shard starts from ``start``, one row of parameters and rule state per fit, and
    every fit has its own order of a shard's rows. ``together(n)`` gives the objective and
    the rule of the fits on ``n`` shards. Returns the ends by shard and fit. The largest
    shard must come first, so that the shards that have a batch left are always the first ones.
    """
    fits = len(seeds)
    ends = np.tile(start, (len(shards), 1))
    thetas, states = ends[:, :width], ends[:, width:]
    orders = np.zeros((len(ends), shards[0][2]), dtype=np.int64)
    for i, (shard, first, size) in enumerate(shards):
        for j, seed in enumerate(seeds):
            orders[i * fits + j, :size] = first + np.random.default_rng([seed, epoch, shard]).permutation(size)
    alone = len(ends) == 1

    def step(objective: Objective, rule: UpdateRule, first: int, last: int, number: int, begin: int, end: int) -> None:
        lanes = 0 if alone else slice(first * fits, last * fits)
        theta, batch = thetas[lanes], orders[lanes, begin:end]
        loss, grad = batch_step(objective, theta, rows.x.take(batch, axis=0), rows.y.take(batch, axis=0))
        if type(rule) in _OWN_RULES:
            kinds = states[lanes].reshape(*theta.shape[:-1], -1, width)
            block = max(1, _CACHED * width // theta.size)
            for i in range(0, width, block):
                rule.advance(theta[..., i: i + block], grad[..., i: i + block], kinds[..., i: i + block])
        else:
            thetas[lanes], states[lanes] = rule.step(theta, grad, states[lanes])
        if losses is not None:
            losses.extend((shard, epoch, number, float(value)) for (shard, _, _), value in zip(shards[first:last], np.atleast_1d(loss)))

    done = 0
    for last in range(len(shards), 0, -1):
        full = shards[last - 1][2] // batch_size
        if full > done:
            both = together(last)
            for s in range(done, full):
                step(*both, 0, last, s, s * batch_size, (s + 1) * batch_size)
            done = full
    both = together(1)
    for i, (_, _, size) in enumerate(shards):
        if size % batch_size:
            step(*both, i, i + 1, size // batch_size, size - size % batch_size, size)
    return ends.reshape(len(shards), *start.shape)


_PIECE = 4096  # parameters in a row between tasks
_MOST_JOINT = 64
_CACHED = 12_288  # parameters that stay in a core's cache with their gradients and rule states
_NEGLIGIBLE = 1e-200


def _in_step(size: int) -> int:
    """How many fits of ``size`` parameters to train in step. Small ones share the cost of a call; large ones would leave the cache."""
    return max(1, min(_MOST_JOINT, 4 * _CACHED // size))


def _can_join(objective: Objective, optimizer: str) -> bool:
    return vars(type(objective)).get("joint", False) and UPDATE_RULES[optimizer] in _OWN_RULES


def _joint_fits(specs: list, sizes: list[int], groups: int, record_losses: bool) -> list[list[list[int]]]:
    """Per group of tasks the sets of candidates that it trains in step.

    Fits of the same shape and update rule share their matrix products, as long as
    every group has work. The costliest sets are dealt first, each to the group with least to do.
    """
    alike: dict[tuple, list[int]] = {}
    for c, spec in enumerate(specs):
        kind, rule = type(spec.objective), UPDATE_RULES[spec.optimizer]
        key: tuple = (c,)
        if not record_losses and _can_join(spec.objective, spec.optimizer):
            own = {k: v for k, v in vars(spec.objective).items() if k != "lb"}
            key = (kind, repr(own), getattr(spec.objective, "lb", 0.0) > 0, rule, repr(spec.optimizer_config), spec.epoch, spec.batch_size)
        alike.setdefault(key, []).append(c)
    one = [spec.epoch * (2_000 + size) for spec, size in zip(specs, sizes)]
    sets = []
    for cs in alike.values():
        # A set of long fits must not take longer than the other groups' work.
        most = max(1, min(_in_step(sizes[cs[0]]), len(specs) // groups, sum(one) // (groups * one[cs[0]])))
        sets += [cs[i: i + most] for i in range(0, len(cs), most)]
    cost = {id(cs): len(cs) * one[cs[0]] for cs in sets}
    dealt, load = [[] for _ in range(groups)], [0] * groups
    for cs in sorted(sets, key=lambda cs: -cost[id(cs)]):
        group = load.index(min(load))
        dealt[group].append(cs)
        load[group] += cost[id(cs)]
    return dealt


def _together(specs: list, rules: list, fits: list[int], with_loss: bool, shards: int) -> tuple[Objective, UpdateRule]:
    """Objective and update rule of ``fits`` in step on a number of shards."""
    objective, rule = copy.copy(specs[fits[0]].objective), copy.copy(rules[fits[0]])
    objective.with_loss = with_loss
    if len(fits) > 1:
        rule.lr = np.array([[rules[c].lr] for c in fits] * shards)
        if hasattr(objective, "lb"):
            objective.lb = np.array([[specs[c].objective.lb] for c in fits] * shards)
    return objective, rule


def _many_round(specs: list, rules: list, thetas: list, states: list, first_epoch: int, span: int, dealt: list,
                record_losses: bool, width: int):
    """Train the candidates of a task's group on all shards of the task for up to
    ``span`` epochs from ``first_epoch``, averaging the shards after every epoch
    (weighted by their rows)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        group = batches[0].column("__group")[0].as_py()
        rows = _TaskRows.of(pa.Table.from_batches(batches), width)
        batches.clear()
        shards = sorted(rows.shards, key=lambda shard: -shard[2])
        total = len(rows.x)
        for fits in dealt[group]:
            spec, losses, size = specs[fits[0]], [] if record_losses else None, len(thetas[fits[0]])
            last = min(first_epoch + span, spec.epoch)
            if first_epoch >= last:
                continue
            start = np.stack([np.concatenate([thetas[c], states[c]]) for c in fits])
            joint, seeds = _can_join(spec.objective, spec.optimizer), [specs[c].seed for c in fits]
            together = lru_cache(partial(_together, specs, rules, fits, record_losses))
            prepared = _TaskRows(spec.objective.prepare(rows.x), rows.y, rows.shards)
            most = max(1, _in_step(size) // len(fits)) if joint else 1
            for epoch in range(first_epoch, last):
                if joint:  # Numbers that have faded away would slow every operation down once they are subnormal.
                    start[np.abs(start) < _NEGLIGIBLE] = 0.0
                mean = np.zeros_like(start)
                for i in range(0, len(shards), most):
                    some = shards[i: i + most]
                    ends = _train_epoch(together, start, size, prepared, some, epoch, spec.batch_size, seeds, losses)
                    for (_, _, n), end in zip(some, ends):
                        mean += end * (n / total)
                start = mean
            for c, end in zip(fits, start):
                pieces = [end[i: i + _PIECE] for i in range(0, len(end), _PIECE)]
                yield _round_batch({"candidate": c, "kind": "params", "shard": rows.shards[0][0], "epoch": last - 1, "step": range(len(pieces)),
                                    "rows": total, "loss": float("nan"), "vec": pieces})
            if losses:
                s_, e_, t_, l_ = zip(*losses)
                yield _round_batch({"candidate": fits[0], "kind": "loss", "shard": s_, "epoch": e_, "step": t_, "rows": 0, "loss": l_,
                                    "vec": [None] * len(losses)})

    return run


_ROUND_FIELDS = pa.schema([("candidate", pa.int32()), ("kind", pa.string()), ("shard", pa.int32()), ("epoch", pa.int32()), ("step", pa.int32()),
                           ("rows", pa.int64()), ("loss", pa.float64()), ("vec", pa.list_(pa.float64()))])


def _round_batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(pd.DataFrame(columns), schema=_ROUND_FIELDS, preserve_index=False)


def _full_gradient(objective: Objective, theta: np.ndarray, batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss_sum, grad_sum, count, rows = 0.0, np.zeros_like(theta), 0.0, 0
        for _, x_raw, y in _shard_rows(batches):
            x = objective.prepare(x_raw)
            ls, gs, c = objective.data_terms(theta, x, y, batch_size)
            loss_sum += ls
            grad_sum = grad_sum + gs
            count += c
            rows += x.shape[0]
        if rows:
            yield pd.DataFrame({"kind": ["grad"], "shard": [0], "epoch": [0], "step": [0], "rows": [rows],
                                "loss": [loss_sum], "vec": [np.concatenate([grad_sum, [count, rows, loss_sum]]).tolist()]})

    return run


def _summed_vector(rows: DataFrame) -> np.ndarray:
    """Elementwise sum of ``vec`` over rows: a Spark aggregation per position,
    packed into one array before it reaches the driver."""
    cells = rows.select(F.posexplode("vec").alias("pos", "v"))
    sums = cells.groupBy("pos").agg(F.sum("v").alias("v"))
    packed = sums.agg(F.sort_array(F.collect_list(F.struct("pos", "v"))).alias("pv")).first()["pv"]
    return np.array([p["v"] for p in packed or []], dtype=np.float64)


def _mean_piece(table: pa.Table) -> pa.Table:
    """The mean of one piece of a candidate's parameters, weighted by the rows that each task read."""
    rows = table.column("rows").to_numpy().astype(np.float64)
    cells = table.column("vec").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
    mean = rows @ cells / rows.sum()
    return pa.table({"candidate": table.column("candidate")[:1], "step": table.column("step")[:1], "vec": pa.array([mean], pa.list_(pa.float64()))})


def _candidate_vectors(rows: DataFrame, count: int, tasks: int) -> list[np.ndarray | None]:
    """Per candidate, the row-weighted elementwise mean of ``vec`` over its tasks.

    The mean is a Spark aggregation per candidate and piece of its parameters, so
    the driver receives one parameter vector per candidate whatever the number of
    tasks. With one task there is nothing to average."""
    rows = rows.select("candidate", "step", "rows", "vec")
    if tasks > 1:
        rows = rows.groupBy("candidate", "step").applyInArrow(_mean_piece, "candidate int, step int, vec array<double>")
    pieces: dict[int, dict[int, np.ndarray]] = {}
    table = rows.select("candidate", "step", "vec").toArrow()
    for c, step, vec in zip(*(table.column(name) for name in ("candidate", "step", "vec"))):
        pieces.setdefault(c.as_py(), {})[step.as_py()] = vec.values.to_numpy(zero_copy_only=False)
    return [np.concatenate([pieces[c][i] for i in sorted(pieces[c])]) if c in pieces else None for c in range(count)]


# ---------------------------------------------------------------- the fit


@dataclass
class GradientFit:
    """Result of a fit: parameters, the rule state, and where batch losses live."""

    theta: np.ndarray
    objective: Objective
    shards: int
    rows: int
    mode: str
    loss_paths: list[str] = field(default_factory=list)
    step_losses: list[tuple[int, int, float]] = field(default_factory=list)
    candidate: int = 0

    def losses(self, spark: SparkSession) -> DataFrame:
        """Batch losses as ``(epoch, shard, step, loss)``."""
        if self.loss_paths:
            rows = spark.read.parquet(*self.loss_paths)
            return rows.filter((F.col("kind") == "loss") & (F.col("candidate") == self.candidate)).select(
                "epoch", "shard", "step", "loss")
        return spark.createDataFrame(
            [(e, 0, s, float(v)) for e, s, v in self.step_losses], "epoch int, shard int, step int, loss double")


ROWS_PER_SHARD = 8192
ROWS_PER_EXCHANGE = 65_536
TASK_BYTES = 192 << 20


def choose_shards(rows: int, rows_per_shard: int | None = None) -> int:
    """Shards of about ``rows_per_shard`` rows at most, whatever the table's size and width."""
    return int(max(1, math.ceil(rows / max(1, rows_per_shard or ROWS_PER_SHARD))))


def choose_tasks(shards: int, rows: int, width: int) -> int:
    """Tasks that hold about 192 MiB of numbers each, with at least a shard to train."""
    return int(min(shards, max(1, math.ceil(8 * rows * (width + 3) / TASK_BYTES))))


def idle_tasks(rows: int, fits: int, cores: int) -> int:
    """Tasks per fit that would leave no core idle, each with enough rows to outweigh an exchange after every epoch."""
    return max(1, min(cores // fits, rows // ROWS_PER_EXCHANGE))


@dataclass
class FitSpec:
    """One candidate of a joint fit: an objective and its training settings."""

    objective: Objective
    optimizer: str = "sgd"
    lr: float = 0.01
    epoch: int = 20
    batch_size: int = 32
    seed: int = 0
    optimizer_config: dict | None = None
    init: np.ndarray | None = None


def _probe(train: DataFrame) -> tuple[int, int, int]:
    """Feature width, target width and row count, in one pass."""
    k = F.size("y") if dict(train.dtypes)["y"].startswith("array") else F.lit(1)
    probe = train.agg(F.max(F.size("features")).alias("w"), F.max(k).alias("k"), F.count(F.lit(1)).alias("n")).first()
    if not probe["n"]:
        raise ValueError("cannot fit on an empty table")
    return int(probe["w"]), int(probe["k"]), int(probe["n"])


def fit_many(train: DataFrame, specs: list[FitSpec], *, shard_seed: int = 0, shards: int | None = None,
             rows_per_shard: int | None = None, tasks: int | None = None, record_losses: bool = False,
             max_replicated_rows: int = 5_000_000, probe: tuple[int, int, int] | None = None) -> list[GradientFit]:
    """Fit many candidates (parameter settings, seeds) in shared passes over one table.

    Every task trains the candidates of its group on its shards. ``tasks`` changes
    only where the work runs, not its result. While cores are idle and the table
    is small, rows are copied into up to one group per idle core (bounded by
    ``max_replicated_rows``) so that candidates train in parallel; a large table
    is never copied. ``probe`` gives (feature width, target width, rows) when
    the caller already knows them, which saves a pass over the table."""
    if not specs:
        return []
    spark = train.sparkSession
    width, y_width, n = probe if probe is not None and probe[2] else _probe(train)
    thetas, rules, states = [], [], []
    for spec in specs:
        spec.objective.setup(width, y_width)
        theta = np.asarray(spec.init, dtype=np.float64).copy() if spec.init is not None else spec.objective.init(
            np.random.default_rng(spec.seed))
        rule = make_update_rule(spec.optimizer, spec.lr, **(spec.optimizer_config or {}))
        thetas.append(theta)
        rules.append(rule)
        states.append(np.zeros(rule.state_size(theta.shape[0])))
    k = shards or choose_shards(n, rows_per_shard)
    cores = spark.sparkContext.defaultParallelism
    given = tasks
    tasks = min(k, tasks or max(choose_tasks(k, n, width + y_width), idle_tasks(n, len(specs), cores)))
    groups = int(max(1, min(len(specs), cores // tasks, max_replicated_rows // max(n, 1))))
    if tasks > 1 and not given:  # Tasks meet after every epoch anyway, so no core needs to stay idle.
        tasks = min(k, max(tasks, cores // groups))
    shard = F.pmod(F.xxhash64(F.col("row_id"), F.lit(shard_seed)), F.lit(k)).cast("int")
    data = train.select(shard.alias("__shard"), "row_id", "features", "y").withColumn(
        "__group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    data = cut_lineage(data.repartitionById(groups * tasks, (F.col("__group") * tasks + F.col("__shard") % tasks).cast("int")))
    dealt = _joint_fits(specs, [len(t) for t in thetas], groups, record_losses)
    fits = [GradientFit(t, spec.objective, k, n, "local") for t, spec in zip(thetas, specs)]
    last = max(spec.epoch for spec in specs)
    # One task averages its shards itself; several meet on Spark after every epoch.
    span = last if tasks == 1 else 1
    for epoch in range(0, last, span):
        folder = fresh_folder(spark, "round")
        data.mapInArrow(_many_round(specs, rules, thetas, states, epoch, span, dealt, record_losses, width),
                        _MANY_SCHEMA).write.parquet(folder)
        out = spark.read.parquet(folder)
        vectors = _candidate_vectors(out.filter(F.col("kind") == "params"), len(specs), tasks)
        for c, vec in enumerate(vectors):
            if vec is not None:
                size = thetas[c].shape[0]
                thetas[c], states[c] = vec[:size], vec[size:]
                fits[c].loss_paths.append(folder)
                fits[c].candidate = c
    for fit, theta in zip(fits, thetas):
        fit.theta = theta
    return fits


def fit_gradient(train: DataFrame, objective: Objective, *, optimizer: str = "sgd", lr: float = 0.01,
                 epoch: int = 20, batch_size: int = 32, seed: int = 0, mode: str = "local",
                 shards: int | None = None, rows_per_shard: int | None = None, tasks: int | None = None,
                 record_losses: bool = True, init: np.ndarray | None = None,
                 optimizer_config: dict | None = None, probe: tuple[int, int, int] | None = None) -> GradientFit:
    """Fit ``objective`` on ``train`` (columns ``row_id``, ``features`` array, ``y``
    double or array). Only parameter-sized values reach the driver."""
    if mode == "local":
        spec = FitSpec(objective, optimizer, lr, epoch, batch_size, seed, optimizer_config, init)
        return fit_many(train, [spec], shard_seed=seed, shards=shards, rows_per_shard=rows_per_shard,
                        tasks=tasks, record_losses=record_losses, probe=probe)[0]
    if mode != "synchronous":
        raise ValueError("mode must be 'local' or 'synchronous'")
    width, y_width, n = probe if probe is not None and probe[2] else _probe(train)
    objective.setup(width, y_width)
    theta = np.asarray(init, dtype=np.float64).copy() if init is not None else objective.init(
        np.random.default_rng(seed))
    rule = make_update_rule(optimizer, lr, **(optimizer_config or {}))
    state = np.zeros(rule.state_size(theta.shape[0]))
    k = shards or choose_tasks(choose_shards(n, rows_per_shard), n, width + y_width)
    shard = F.pmod(F.xxhash64(F.col("row_id"), F.lit(seed)), F.lit(k)).cast("int")
    data = cut_lineage(train.select(shard.alias("__shard"), "row_id", "features", "y").repartition(k, "__shard"))
    fit = GradientFit(theta, objective, k, n, mode)
    for e in range(epoch):
        parts = data.mapInPandas(_full_gradient(objective, theta, batch_size), _ROUND_SCHEMA)
        vec = _summed_vector(parts)
        grad_sum, count, rows, loss_sum = vec[:-3], vec[-3], vec[-2], vec[-1]
        if objective.reduce == "mean":
            loss, grad = loss_sum / rows, grad_sum / rows
        elif objective.reduce == "sum":
            loss, grad = loss_sum / rows * batch_size, grad_sum / rows * batch_size
        else:
            loss, grad = (loss_sum / count, grad_sum / count) if count > 0 else (0.0, np.zeros_like(theta))
        p_loss, p_grad = objective.penalty(theta)
        theta, state = rule.step(theta, grad + p_grad, state)
        fit.step_losses.append((e, 0, float(loss + p_loss)))
    fit.theta = theta
    return fit
