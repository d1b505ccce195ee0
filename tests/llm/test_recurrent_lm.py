"""The recurrent network against a plain forward pass, and its gradient against small changes."""

import numpy as np

from snapform.llm import recurrent_lm as lm


def plain_log_likelihoods(weights, texts):
    """Natural log-likelihood of each text's classes, one word at a time."""
    c, s = lm.CLASSES, lm.STATE
    inputs, recurrence, output, bias = np.split(weights, np.cumsum([3 * c * s, 3 * s * s, s * c]))
    inputs, recurrence, output = inputs.reshape(c, 3 * s), recurrence.reshape(s, 3 * s), output.reshape(s, c)
    out = []
    for text in texts:
        state, before, total = np.zeros(s), c - 2, 0.0
        for word in text:
            given, rec = inputs[before], state @ recurrence
            keep, reset = np.split(1 / (1 + np.exp(-(given[: 2 * s] + rec[: 2 * s]))), 2)
            state = keep * state + (1 - keep) * np.tanh(given[2 * s :] + reset * rec[2 * s :])
            scores = state @ output + bias
            total += scores[word] - np.log(np.exp(scores).sum())
            before = word
        out.append(total)
    return np.array(out)


def made_up(sizes):
    dice = np.random.default_rng(2)
    return [dice.integers(0, lm.CLASSES, n) for n in sizes]


def test_scores_equal_a_plain_forward_pass():
    texts = made_up([1, 100, 7, lm.STEPS, 65])  # the state is carried over windows
    network = lm.Network(np.random.default_rng(1).normal(0, 0.5, len(lm.Network().weights)))
    found = lm.log_likelihoods(network, texts) * np.log(10)
    assert np.allclose(found, plain_log_likelihoods(network.weights.astype(float), texts), rtol=1e-4)


def test_gradient_equals_small_changes():
    texts = made_up([9, 6, 4])
    network = lm.Network(np.random.default_rng(1).normal(0, 0.5, len(lm.Network().weights)))
    weights = network.weights.astype(float)
    before, after, real, live = next(lm.windows(texts))
    network.learn(before, after, real, np.zeros((live, lm.STATE), np.float32), 0.0)
    slope = network.mean / 0.1  # the running mean after one update
    c, s = lm.CLASSES, lm.STATE
    some = np.random.default_rng(3)
    edges = np.cumsum([0, 3 * c * s, 3 * s * s, s * c, c])
    for low, high in zip(edges, edges[1:], strict=False):
        for i in some.choice(np.arange(low, high), 40, replace=False):
            change = np.zeros(len(weights))
            change[i] = 1e-5
            up, down = (-plain_log_likelihoods(weights + d, texts).sum() / real.sum() for d in (change, -change))
            assert np.isclose(slope[i], (up - down) / 2e-5, rtol=1e-2, atol=1e-5)
