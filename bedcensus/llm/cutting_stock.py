"""Cutting-stock solver for a histogram of widths, using column generation (Gilmore and Gomory, 1961).

The problem size depends only on the bin capacity, not on the number of items. A pattern gives the number of
items of each width in one bin. In both patterns and the demand, index ``i`` corresponds to width ``i + 1``.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9


def solve_cutting_stock(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, count) pairs that satisfy ``demand`` exactly, using bins of capacity ``len(demand)``.

    The LP solution is rounded down, then rounded up where the remaining demand allows. The few leftover items
    are packed greedily, widest first.
    """
    patterns, lp_counts = solve_relaxation(demand)
    remaining = demand.astype(np.int64)
    counts = np.zeros(len(lp_counts), np.int64)
    for requested_counts in (
        np.floor(lp_counts + _TOLERANCE),
        lp_counts % 1 > _TOLERANCE,
    ):
        for idx in np.argsort(-(lp_counts % 1), kind="stable"):
            allocated = max(
                0,
                min(
                    int(requested_counts[idx]),
                    _max_pattern_uses(patterns[idx], remaining),
                ),
            )
            counts[idx] += allocated
            remaining -= allocated * patterns[idx]
    plan = [(pattern, int(count)) for pattern, count in zip(patterns, counts) if count]
    while remaining.any():
        pattern = _build_greedy_pattern(remaining)
        plan.append((pattern, _max_pattern_uses(pattern, remaining)))
        remaining -= plan[-1][1] * pattern
    return plan


def solve_relaxation(
    demand: np.ndarray, gap: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional counts that satisfy ``demand`` with the fewest bins, within a relative ``gap``.

    Solves the LP relaxation with the revised simplex method. When no candidate pattern improves the objective
    enough at the current dual prices, the knapsack pricing subproblem generates new ones.
    """
    capacity = len(demand)
    widths = np.flatnonzero(demand) + 1
    basis = np.diag(capacity // widths)
    basis_inv = np.diag(1 / basis.diagonal())
    # Perturb the demand slightly upward to prevent cycling on degenerate pivots.
    perturbed_demand = demand[widths - 1] * (
        1 + 1e-7 * np.random.default_rng(0).random(len(widths))
    )
    counts = basis_inv @ perturbed_demand
    lower_bound = perturbed_demand @ widths / capacity
    candidates, best_improvement = basis.copy(), 1.0
    while len(widths):
        prices = basis_inv.sum(axis=0)
        if (candidates @ prices).max() - 1 < best_improvement / 10:
            candidates = find_best_patterns(widths, prices, capacity)
            best_improvement = (candidates @ prices).max() - 1
            lower_bound = max(lower_bound, counts.sum() / (1 + best_improvement))
        if counts.sum() <= lower_bound * (1 + gap):
            break
        pattern = candidates[(candidates @ prices).argmax()]
        direction = basis_inv @ pattern
        leaving_idx = np.divide(
            counts,
            direction,
            out=np.full(len(counts), np.inf),
            where=direction > _TOLERANCE,
        ).argmin()
        pivot_row = basis_inv[leaving_idx] / direction[leaving_idx]
        basis_inv -= np.outer(direction, pivot_row)
        basis_inv[leaving_idx], basis[leaving_idx] = pivot_row, pattern
        counts = np.maximum(basis_inv @ perturbed_demand, 0)
    patterns = np.zeros((len(widths), capacity), np.int64)
    patterns[:, widths - 1] = basis
    return patterns, np.maximum(basis_inv @ demand[widths - 1], 0)


def find_best_patterns(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each width.

    Solves an unbounded knapsack by dynamic programming. ``widths`` must be sorted in ascending order.
    """
    best_values = np.zeros(capacity + 1)
    counts = np.zeros((capacity + 1, len(widths)))
    for size, num_feasible in enumerate(
        np.searchsorted(widths, np.arange(capacity + 1), side="right")
    ):
        if num_feasible:
            values = best_values[size - widths[:num_feasible]] + prices[:num_feasible]
            if values[item := values.argmax()] > 0:
                best_values[size], counts[size] = (
                    values[item],
                    counts[size - widths[item]],
                )
                counts[size, item] += 1
    return counts[capacity - widths] + np.eye(len(widths))


def _max_pattern_uses(pattern: np.ndarray, remaining: np.ndarray) -> int:
    return int((remaining[pattern > 0] // pattern[pattern > 0]).min())


def _build_greedy_pattern(remaining: np.ndarray) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    free_capacity = len(remaining)
    for idx in np.flatnonzero(remaining)[::-1]:
        pattern[idx] = min(remaining[idx], free_capacity // (idx + 1))
        free_capacity -= pattern[idx] * (idx + 1)
    return pattern
