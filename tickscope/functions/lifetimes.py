"""Sliding-window moments in NumPy, where each value is active for a range of steps."""

from typing import NamedTuple

import numpy as np
import pandas as pd


class Moments(NamedTuple):
    """Count, mean and sum of squared deviations at each position."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray

    @property
    def variance(self) -> np.ndarray:
        """The population variance, or 0 where there are no values."""
        return self.squares / np.maximum(self.n, 1)

    def take(self, positions: np.ndarray) -> "Moments":
        """Return the moments at the given positions."""
        return Moments(*(column[positions] for column in self))

    def pooled_with(self, other: "Moments") -> "Moments":
        """Merge these moments with `other` element-wise."""
        n = self.n + other.n
        delta = other.mean - self.mean
        mean_shift = delta * (other.n / np.maximum(n, 1))
        return Moments(
            n,
            self.mean + mean_shift,
            self.squares + other.squares + delta * self.n * mean_shift,
        )


def compute_moments_by_position(
    positions: np.ndarray, values: np.ndarray, size: int
) -> Moments:
    """Compute moments for each of `size` positions. Identical values give exactly zero variance."""
    n = np.bincount(positions, minlength=size)
    reference = np.zeros(size)
    reference[positions] = values
    deltas = values - reference[positions]
    mean_delta = np.bincount(positions, deltas, size) / np.maximum(n, 1)
    sum_squares = np.bincount(positions, (deltas - mean_delta[positions]) ** 2, size)
    return Moments(n, reference + mean_delta, sum_squares)


def compute_active_moments(
    start: np.ndarray, stop: np.ndarray, values: np.ndarray, num_steps: int
) -> Moments:
    """Compute the moments of the values active at each step (`start <= step < stop`).

    As in a segment tree, each range is split into aligned blocks of 1, 2, 4, ... steps, and each
    step merges its enclosing block at every level. Expired values are never subtracted, so an
    extreme outlier leaves no residual rounding error.
    """
    block_index = np.arange(num_steps)
    total = Moments(
        np.zeros(num_steps, dtype=np.int64), np.zeros(num_steps), np.zeros(num_steps)
    )
    while (is_nonempty := start < stop).any():
        start = start[is_nonempty]
        stop = stop[is_nonempty]
        values = values[is_nonempty]
        odd_start = (start & 1) == 1
        odd_stop = (stop & 1) == 1
        block_moments = compute_moments_by_position(
            np.concatenate([start[odd_start], stop[odd_stop] - 1]),
            np.concatenate([values[odd_start], values[odd_stop]]),
            block_index[-1] + 1,
        )
        total = total.pooled_with(block_moments.take(block_index))
        start = (start + 1) >> 1
        stop = stop >> 1
        block_index = block_index >> 1
    return total


def compute_batch_windows(
    group: np.ndarray,
    batch_no: np.ndarray,
    event_time: np.ndarray,
    price: np.ndarray,
    horizon: int,
) -> tuple[np.ndarray, np.ndarray, Moments]:
    """Compute window moments for rows sorted by group and batch, with one step per (group, batch).

    Returns each row's step and, per step, the running maximum event time and the moments of the
    received prices within `horizon` of it. A row with a NaN price only advances event time.
    """
    is_batch_start = np.r_[
        True, (batch_no[1:] != batch_no[:-1]) | (group[1:] != group[:-1])
    ]
    is_batch_end = np.r_[is_batch_start[1:], True]
    step = np.cumsum(is_batch_start) - 1
    max_time = pd.Series(event_time).groupby(group).cummax().to_numpy()[is_batch_end]

    # The running maximum is monotonic, so a price is active from its own batch until the first one
    # whose maximum exceeds event_time + horizon. Complex numbers sort as (group, time) pairs.
    sort_keys = group[is_batch_end] + 1j * max_time
    expiry_step = np.searchsorted(
        sort_keys, group + 1j * (event_time + horizon), side="right"
    )
    has_price = ~np.isnan(price)
    return (
        step,
        max_time,
        compute_active_moments(
            step[has_price], expiry_step[has_price], price[has_price], len(max_time)
        ),
    )
