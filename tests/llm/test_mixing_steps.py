"""Gradient steps towards domain targets when every document must stay."""

import numpy as np

from tessel.llm.mixing import fit_steps, replay, token_targets


def test_few_steps_reach_the_targets_with_a_least_rate(spark):
    rng = np.random.default_rng(2)
    shares = np.repeat(np.eye(3), [700, 200, 100], axis=0)
    shares[::25] = rng.dirichlet([1, 1, 1], len(shares[::25]))
    tokens = rng.integers(1, 400, len(shares))
    natural = tokens @ shares
    wanted = (natural / natural.sum()) ** 0.9
    targets = token_targets(natural, wanted / wanted.sum(), 1.0)
    members = spark.createDataFrame([(int(t), x.tolist()) for t, x in zip(tokens, shares)], "tokens long, shares array<double>")
    steps = fit_steps(members, targets, natural, 1.0)
    rates = replay(shares, steps, 1.0)
    assert len(steps) <= 10 and rates.min() >= 1
    assert np.allclose((rates * tokens) @ shares / targets, 1, atol=1e-3)


def test_the_total_stays_without_a_least_rate():
    assert np.allclose(token_targets(np.array([30.0, 10.0]), np.array([0.5, 0.5]), 0.0), [20, 20])
