"""Solve multiple SVM problems in shared passes, using the duality gap as the stopping criterion.

Problems with the same kernel form a regularization path of increasing `c`. Each is warm-started
from the dual variables and weights of the previous one, and the paths advance concurrently.
"""

from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

from mailwinnow.models.svm.consensus import Consensus, lower_bound, objective
from mailwinnow.models.svm.exchange import Exchange, PassSteps
from mailwinnow.models.svm.hinge import Block, Problem
from mailwinnow.models.svm.model import Fit

MAX_PASSES = 1000


class _FitState(NamedTuple):
    """An active fit's index, warm-start source, pass count and best lower bound so far."""

    fit: int
    after: int | None = None
    n_passes: int = 0
    bound: float = 0.0


def solve(
    exchange: Exchange, problems: Sequence[Problem], tolerance: float, max_running: int
) -> list[Fit]:
    """Solve each problem to a relative `tolerance`, raising if one needs more than `MAX_PASSES`.

    The sparse weights remain in the exchange state. Use `sparse_weights` to extract them.
    """
    dense = _init_consensus(exchange, problems)
    pending = {}
    fits = {}
    for fit_id in sorted(range(len(problems)), key=problems.__getitem__):
        pending.setdefault(problems[fit_id].kernel, []).append(fit_id)
    active = {kernel: _FitState(path.pop(0)) for kernel, path in pending.items()}
    while active:
        running = list(islice(active.values(), max_running))
        dense, pass_stats = _advance(exchange, problems, dense, running)
        for (fit_id, prev_id, n_passes, bound), stats in zip(running, pass_stats):
            kernel, primal = problems[fit_id].kernel, objective(*stats)
            n_passes = n_passes + 1
            bound = max(bound, lower_bound(*stats))
            if primal <= (1 + tolerance) * bound:
                fits[fit_id] = Fit(
                    kernel, dense[fit_id].judged, primal, bound, n_passes
                )
                del active[kernel]
                if pending[kernel]:
                    active[kernel] = _FitState(pending[kernel].pop(0), after=fit_id)
            elif n_passes < MAX_PASSES:
                active[kernel] = _FitState(fit_id, prev_id, n_passes, bound)
            else:
                raise RuntimeError(f"the SVM did not converge in {MAX_PASSES} passes")
    return [fits[fit_id] for fit_id in range(len(problems))]


def sparse_weights(states: list[Consensus]) -> np.ndarray:
    """Extract one row of sparse weights per problem from the final exchange state."""
    return np.array([state.judged for state in states], float)


def _init_consensus(exchange: Exchange, problems: Sequence[Problem]) -> list[Consensus]:
    """Initialize consensus from per-block feature masses and return the dense weight states."""

    def compute_masses(block: Block, *_) -> tuple:
        stats = [
            np.array([masses, np.sqrt(masses)])
            for masses in map(block.masses, problems)
        ]
        sparse, dense = zip(*(np.hsplit(pair, [block.n_features]) for pair in stats))
        return {}, list(dense), np.vstack(sparse)

    def init_states(_: int, sums: np.ndarray) -> tuple:
        pairs = np.vsplit(sums, len(problems))
        return [
            Consensus.start(problem.c, *pair) for problem, pair in zip(problems, pairs)
        ], []

    pairs, _ = exchange.run(
        PassSteps(
            lambda n: np.zeros((0, n)), compute_masses, 2 * len(problems), init_states
        )
    )
    return [
        Consensus.start(p.c, *pair, ends_in_intercept=True)
        for p, pair in zip(problems, pairs)
    ]


def _advance(
    exchange: Exchange,
    problems: Sequence[Problem],
    dense: list[Consensus],
    running: list[_FitState],
) -> tuple[list[Consensus], list[tuple]]:
    """Run one pass for the running fits. Dense weights are small and ship in the task closure."""

    def warm_start(states: list[Consensus]) -> list[Consensus]:
        return [
            (
                states[i]
                if n_passes or prev_id is None
                else states[i].starting_from(states[prev_id])
            )
            for i, prev_id, n_passes, _ in running
        ]

    def send(states: list[Consensus]) -> np.ndarray:
        return np.vstack([state.offer() for state in warm_start(states)])

    dense_messages = [state.offer() for state in warm_start(dense)]

    def update_block(block: Block, duals: dict, sparse_messages: np.ndarray) -> tuple:
        totals, updates = [], []
        for run, *parts in zip(
            running, np.vsplit(sparse_messages, len(running)), dense_messages
        ):
            problem = problems[run.fit]
            message = np.hstack(parts)
            dual = duals.get(problem.kernel)
            duals[problem.kernel], update, sums = block.ascend(
                problem, dual, message, run.n_passes
            )
            totals += [sums, update[block.n_features :]]
            updates.append(update[: block.n_features])
        return duals, totals, np.array(updates)

    def receive(states: list[Consensus], updates: Sequence[np.ndarray]) -> tuple:
        new_states, norms = zip(*map(Consensus.advance, warm_start(states), updates))
        updated = {run.fit: state for run, state in zip(running, new_states)}
        solved_ids = (run.after for run in running if run.after is not None)
        updated |= {fit_id: states[fit_id].retired() for fit_id in solved_ids}
        return [
            updated.get(fit_id, state) for fit_id, state in enumerate(states)
        ], list(norms)

    totals, sparse_norms = exchange.run(
        PassSteps(send, update_block, len(running), receive)
    )
    dense, dense_norms = receive(dense, totals[1::2])
    return dense, list(zip(totals[0::2], np.add(sparse_norms, dense_norms)))
