"""Hidden Markov chains over sequences of symbols: expected counts and exact likelihoods with NumPy.

Many sequences advance together, one symbol at a time: they are laid out so
that the symbols at one place of all sequences lie side by side. Likelihoods
scale each step to a sum of one and add up the scales. Expected counts only need
ratios, so there every few steps are scaled, before numbers get too small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


#: Steps between two scalings. One step makes a sum smaller by the least likely change of state at most, as each symbol's largest probability counts as one.
SCALED_EVERY = 8


@dataclass
class Chain:
    """Probabilities of the first state, of the next state (rows: from), and of each symbol (states x symbols)."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    @classmethod
    def fitted(cls, start: np.ndarray, step: np.ndarray, emit: np.ndarray, share: np.ndarray, weight: float = 50.0) -> Chain:
        """The chain of expected counts; each state also sees ``weight`` symbols with their overall ``share``."""
        start, step, emit = start + 1.0, step + 1.0, emit + weight * share
        return cls(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def stretches(first: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sequences ``first[i]`` to ``first[i + 1]`` cut into stretches: sequence, number in it, start and length of each."""
    pieces = -(-np.diff(first) // longest)
    owner = np.repeat(np.arange(len(pieces)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = first[:-1][owner] + number * longest
    return owner, number, starts, np.minimum(longest, first[1:][owner] - starts)


def alive(lengths: np.ndarray) -> np.ndarray:
    """How many sequences, sorted longest first, reach each place."""
    return np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")


def expected_counts(chain: Chain, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often the chain is expected to start in, step between and emit from each state (forward and backward pass)."""
    order = np.argsort(-lengths, kind="stable")
    starts, reach = starts[order], alive(lengths[order])
    offsets = np.r_[0, np.cumsum(reach)]
    at = np.concatenate([starts[:n] + t for t, n in enumerate(reach)])
    symbols = symbols[at]
    seen = (chain.emit / chain.emit.max(axis=0)).take(symbols, axis=1)
    states, turn = np.empty_like(seen), np.ascontiguousarray(chain.step.T)
    now = np.repeat(chain.start[:, None], len(starts), axis=1)
    for t, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        now = np.multiply(turn @ now[:, :b - a] if t else now, seen[:, a:b], out=states[:, a:b])
        if t % SCALED_EVERY == 0:
            now /= now.sum(axis=0)
    after = np.ones_like(states)
    for t, (a, b, c) in enumerate(zip(offsets[-3::-1].tolist(), offsets[-2::-1].tolist(), offsets[:0:-1].tolist())):
        later = seen[:, b:c]
        later *= after[:, b:c]
        if t % SCALED_EVERY == 0:
            later /= later.sum(axis=0)
        np.matmul(chain.step, later, out=after[:, a:a + c - b])
    after *= states
    share = 1 / after.sum(axis=0)
    after *= share
    states *= share
    previous = np.arange(offsets[1], offsets[-1]) - np.repeat(reach[:-1], reach[1:])
    steps = chain.step * (states.take(previous, axis=1) @ seen[:, offsets[1]:].T)
    return after[:, :offsets[1]].sum(axis=1), steps, np.stack([np.bincount(symbols, row, chain.emit.shape[1]) for row in after])


def log_likelihoods(chain: Chain, symbols: np.ndarray, first: np.ndarray, longest: int = 2048) -> np.ndarray:
    """The exact natural log-likelihood of each sequence ``symbols[first[i]:first[i + 1]]``, none of them empty.

    A sequence of more than ``longest`` symbols is cut. Each later stretch is
    run from every state by itself, side by side with all others, and the
    results are chained in order, which gives the same value as one long run.
    """
    k, n = len(chain.start), len(first) - 1
    owner, number, starts, lengths = stretches(first, longest)
    later = number > 0
    runs = np.r_[np.flatnonzero(~later), np.repeat(np.flatnonzero(later), k)]
    now = np.hstack([np.repeat(chain.start[:, None], n, axis=1), np.tile(chain.step.T, later.sum())])  # a step from each state
    order = np.argsort(-lengths[runs], kind="stable")
    starts, now, logs, turn = starts[runs][order], now[:, order], np.zeros(len(runs)), np.ascontiguousarray(chain.step.T)
    for t, m in enumerate(alive(lengths[runs][order])):
        states = (turn @ now[:, :m] if t else now[:, :m]) * chain.emit[:, symbols[starts[:m] + t]]
        scale = states.sum(axis=0)
        now[:, :m] = states / scale
        logs[:m] += np.log(scale)
    back = np.argsort(order)
    logs, now = logs[back], now[:, back]
    total, state = logs[:n], now[:, :n]
    logs, ends = logs[n:].reshape(-1, k), now[:, n:].reshape(k, -1, k)
    owner, number = owner[later], number[later]
    for turn_no in range(1, int(number.max(initial=0)) + 1):
        here = np.flatnonzero(number == turn_no)
        who, top = owner[here], logs[here].max(axis=1)
        moved = np.einsum("jni,ni->jn", ends[:, here], np.exp(logs[here] - top[:, None]) * state[:, who].T)
        scale = moved.sum(axis=0)
        total[who] += top + np.log(scale)
        state[:, who] = moved / scale
    return total
