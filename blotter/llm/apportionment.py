"""Allocate an integer number of seats, or a budget, among parties in proportion to their weights."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import islice

import numpy as np

# Enough iterations to narrow any practical interval down to adjacent doubles.
_BISECTION_ITERATIONS = 128
_ROUNDING_MARGIN = 1e-12


def allocate_capped_shares(
    budget: float, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Allocate `budget` by weight, capping each share and redistributing the excess by weight."""
    shares = [0.0] * len(weights)
    positive_weights = {
        party: Fraction(weight) for party, weight in enumerate(weights) if weight > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for party in sorted(
        positive_weights, key=lambda party: caps[party] / positive_weights[party]
    ):
        share = min(
            caps[party], remaining_budget * positive_weights[party] / remaining_weight
        )
        shares[party] = float(share)
        remaining_budget -= share
        remaining_weight -= positive_weights[party]
    return shares


def allocate_sainte_lague(
    votes: np.ndarray, seats: int, caps: np.ndarray
) -> np.ndarray:
    """Allocate `seats` to the highest quotients votes / 1, votes / 3, votes / 5, ..., subject to per-party `caps`.

    Ties go to the lower party index. Bisection finds a quotient just above the last winning one, so only the last
    few seats are assigned individually. Increasing `seats` never reduces a party's allocation.
    """
    if not votes.any():
        return np.zeros(len(votes), np.int64)

    def allocate_at_rate(seats_per_vote: float) -> np.ndarray:
        return np.minimum(np.floor(votes * seats_per_vote + 0.5), caps).astype(np.int64)

    low = 0.0
    high = (seats + 1) / votes[votes > 0].min()
    for _ in range(_BISECTION_ITERATIONS):
        mid = (low + high) / 2
        if allocate_at_rate(mid).sum() <= seats:
            low = mid
        else:
            high = mid
    allocation = allocate_at_rate(low * (1 - _ROUNDING_MARGIN))
    eligible_parties = np.flatnonzero(votes).tolist()
    next_seats = heapq.merge(
        *(
            _inverse_quotients(
                party, votes[party], range(allocation[party], caps[party])
            )
            for party in eligible_parties
        )
    )
    for _, party in islice(next_seats, seats - allocation.sum()):
        allocation[party] += 1
    return allocation


def _inverse_quotients(
    party: int, votes: float, seats: range
) -> Iterator[tuple[float, int]]:
    """Yield (inverse quotient, party) for each additional seat, in ascending order."""
    return (((2 * seat + 1) / votes, party) for seat in seats)
