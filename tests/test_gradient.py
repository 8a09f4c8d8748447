import math

import numpy as np
import pytest

from tablelearn.operators import gradient as gd
from tablelearn.operators.linear_models import AbsoluteErrorRegression, LogisticObjective


def test_update_rules_small_case():
    g1, g2 = np.array([1.0, -2.0]), np.array([0.5, 0.5])
    theta = np.zeros(2)
    rule = gd.make_update_rule("sgd", 0.1, momentum=0.9)
    s = np.zeros(rule.state_size(2))
    theta, s = rule.step(theta, g1, s)
    theta, s = rule.step(theta, g2, s)
    v1 = g1
    v2 = 0.9 * v1 + g2
    assert np.allclose(theta, -0.1 * (v1 + v2))
    rule = gd.make_update_rule("nesterov", 0.1)
    s = np.zeros(rule.state_size(2))
    _, s = rule.step(np.zeros(2), g1, s)
    assert np.allclose(s, 0.9 * (0.9 * 0 + g1) + g1)
    rule = gd.make_update_rule("rmsprop", 1.0)
    t, c = rule.step(np.zeros(2), g1, np.zeros(2))
    assert np.allclose(c, 0.1 * g1 * g1) and np.allclose(t, -g1 / np.sqrt(0.1 * g1 * g1 + 1e-8))
    rule = gd.make_update_rule("adam", 1.0)
    t, st = rule.step(np.zeros(2), g1, np.zeros(4))
    m, v = 0.1 * g1, 0.001 * g1 * g1
    assert np.allclose(t, -m / np.sqrt(v + 1e-8)) and np.allclose(st, np.concatenate([m, v]))


def _finite_difference(obj, theta, x, y, eps=1e-6):
    grad = np.zeros_like(theta)
    for i in range(len(theta)):
        up, down = theta.copy(), theta.copy()
        up[i] += eps
        down[i] -= eps
        grad[i] = (gd.batch_step(obj, up, x, y)[0] - gd.batch_step(obj, down, x, y)[0]) / (2 * eps)
    return grad


def _table(spark, x, y, parts=1):
    rows = [(i, [float(v) for v in xi], float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "row_id long, features array<double>, y double").repartition(parts)


def test_one_shard_is_plain_minibatch_descent(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(50, 3))
    y = (x @ np.array([1.0, -2.0, 0.5]) > 0).astype(float)
    obj = LogisticObjective()
    fit = gd.fit_gradient(_table(spark, x, y, 3), obj, lr=0.1, epoch=3, batch_size=8, seed=7, shards=1)
    theta = obj.init(np.random.default_rng(7))
    rule = gd.make_update_rule("sgd", 0.1)
    state = np.zeros(0)
    for e in range(3):
        order = np.random.default_rng([7, e, 0]).permutation(50)
        for s in range(math.ceil(50 / 8)):
            idx = order[s * 8:(s + 1) * 8]
            _, g = gd.batch_step(obj, theta, x[idx], y[idx][:, None])
            theta, state = rule.step(theta, g, state)
    assert np.allclose(fit.theta, theta)
    losses = fit.losses(spark)
    assert losses.count() == 3 * math.ceil(50 / 8)


def test_result_does_not_depend_on_input_partitioning(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(80, 2))
    y = (x[:, 0] > 0).astype(float)
    a = gd.fit_gradient(_table(spark, x, y, 1), LogisticObjective(), lr=0.1, epoch=2, shards=3, seed=1)
    b = gd.fit_gradient(_table(spark, x, y, 5), LogisticObjective(), lr=0.1, epoch=2, shards=3, seed=1)
    assert np.allclose(a.theta, b.theta)


def test_synchronous_mode_matches_unrolled_full_batch_steps(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(40, 2))
    y = (x[:, 1] > 0).astype(float)
    obj = LogisticObjective(lb=0.1)
    fit = gd.fit_gradient(_table(spark, x, y, 4), obj, mode="synchronous", lr=0.5, epoch=4, seed=2, shards=2)
    theta = obj.init(np.random.default_rng(2))
    for _ in range(4):
        _, g = gd.batch_step(obj, theta, x, y[:, None])
        theta = theta - 0.5 * g
    assert np.allclose(fit.theta, theta)


def test_adam_recovers_planted_weights(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 3))
    w = np.array([0.7, -1.3, 2.0])
    y = x @ w + 0.25

    def terms(theta, xb, yb):
        r = xb @ theta[:-1] + theta[-1] - yb[:, 0]
        return float((r * r).sum()), np.concatenate([2 * xb.T @ r, [2 * r.sum()]])

    obj = gd.CustomObjective(lambda rng_, width: np.zeros(width + 1), terms)
    fit = gd.fit_gradient(_table(spark, x, y), obj, optimizer="adam", lr=0.05, epoch=30, seed=0)
    assert np.allclose(fit.theta, np.append(w, 0.25), atol=1e-2)


def test_fit_many_matches_separate_fits(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(60, 2))
    y = (x[:, 0] - x[:, 1] > 0).astype(float)
    table = _table(spark, x, y, 2)
    specs = [gd.FitSpec(LogisticObjective(lb=lb), "sgd", 0.1, 3, 16, seed) for lb, seed in [(0.0, 1), (0.5, 2)]]
    joint = gd.fit_many(table, specs, shard_seed=4)
    for spec, fit in zip(specs, joint):
        alone = gd.fit_many(table, [gd.FitSpec(LogisticObjective(lb=spec.objective.lb), "sgd", 0.1, 3, 16, spec.seed)],
                            shard_seed=4)[0]
        assert np.allclose(fit.theta, alone.theta)


@pytest.mark.parametrize("optimizer", ["sgd", "adam"])
def test_the_model_does_not_depend_on_the_number_of_tasks(spark, optimizer):
    """Ten shards in one task, in three and in one task each; losses are recorded alike."""
    rng = np.random.default_rng(12)
    x = rng.normal(size=(600, 3))
    table = _table(spark, x, (x @ [1.0, -2.0, 0.5] > 0).astype(float), 8)
    fits = [gd.fit_gradient(table, LogisticObjective(lb=0.01), optimizer=optimizer, lr=0.05, epoch=3, rows_per_shard=60, tasks=tasks)
            for tasks in (1, 3, 10)]
    assert all(fit.shards == 10 and np.allclose(fit.theta, fits[0].theta, rtol=1e-9) for fit in fits)
    losses = [sorted(map(tuple, fit.losses(spark).collect())) for fit in fits]
    assert len(losses[0]) >= 3 * 10 and all(np.allclose(own, losses[0]) for own in losses)


def test_small_and_large_tables_are_trained_alike():
    """Shards hold the same number of rows at every size; the tasks only grow with the bytes."""
    assert [gd.choose_shards(n) for n in (1, 8192, 8193, 10**9)] == [1, 1, 2, 122071]
    assert gd.choose_tasks(2, 16_000, 30) == 1 and gd.choose_tasks(122071, 10**9, 30) > 1000


def test_a_single_fit_of_a_large_table_uses_idle_cores():
    assert [gd.idle_tasks(rows, fits, 12) for rows, fits in ((60_000, 1), (488_000, 1), (10**8, 1), (10**8, 5), (10**8, 40))] == [1, 7, 12, 2, 1]


def test_long_fits_are_not_trained_one_after_the_other():
    """Eight long fits and many short ones on eight groups of tasks: each group gets one long fit."""
    specs = [gd.FitSpec(LogisticObjective(), epoch=200 if i < 8 else 2) for i in range(40)]
    dealt = gd._joint_fits(specs, [4] * len(specs), 8, False)
    assert [sum(c < 8 for fits in group for c in fits) for group in dealt] == [1] * 8


def test_shards_of_a_small_model_train_in_step(monkeypatch):
    """Four shards of unequal size take as many steps as the largest, besides a last partial batch each."""
    rng = np.random.default_rng(13)
    sizes, batches = [70, 65, 40, 9], []
    firsts = np.cumsum([0, *sizes[:-1]]).tolist()
    rows = gd._TaskRows(rng.normal(size=(sum(sizes), 3)), rng.integers(0, 2, (sum(sizes), 1)) * 1.0, list(zip(range(4), firsts, sizes)))
    specs = [gd.FitSpec(LogisticObjective(lb), "adam", lr, seed=seed) for seed, (lb, lr) in enumerate([(0.1, 0.01), (0.2, 0.05)])]
    rules = [gd.make_update_rule(spec.optimizer, spec.lr) for spec in specs]
    for spec in specs:
        spec.objective.setup(3, 1)
    start = np.stack([np.concatenate([spec.objective.init(np.random.default_rng(spec.seed)), np.zeros(8)]) for spec in specs])
    one_step = gd.batch_step
    monkeypatch.setattr(gd, "batch_step", lambda *values: batches.append(values[2].shape) or one_step(*values))
    ends = gd._train_epoch(lambda shards: gd._together(specs, rules, [0, 1], True, shards), start, 4, rows, rows.shards, 0, 16, [0, 1], None)
    assert len(batches) == 4 + 4 and batches[0] == (6, 16, 3)
    for (shard, first, size), end in zip(rows.shards, ends):
        for fit, spec in enumerate(specs):
            theta, state = start[fit, :4], start[fit, 4:]
            order = first + np.random.default_rng([spec.seed, 0, shard]).permutation(size)
            for i in range(0, size, 16):
                _, gradient = one_step(spec.objective, theta, rows.x[order[i: i + 16]], rows.y[order[i: i + 16]])
                theta, state = rules[fit].step(theta, gradient, state)
            assert np.allclose(end[fit], np.concatenate([theta, state]), rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("name", ["sgd", "momentum", "nesterov", "rmsprop", "adam"])
def test_steps_in_place_are_the_same_steps(name):
    rng, rule = np.random.default_rng(14), gd.make_update_rule(name, 0.1)
    theta, state = rng.normal(size=6), np.zeros(rule.state_size(6))
    own, kinds = theta.copy(), state.reshape(-1, 6).copy()
    for _ in range(3):
        gradient = rng.normal(size=6)
        theta, state = rule.step(theta, gradient, state)
        for part in (slice(0, 4), slice(4, 6)):
            rule.advance(own[part], gradient[part], kinds[:, part])
    assert (own == theta).all() and (kinds.ravel() == state).all()
