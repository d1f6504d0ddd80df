"""NumPy routines that run inside Spark tasks on the arrays of a single series."""

import numpy as np


def solve_tridiagonal(
    below: np.ndarray, diagonal: np.ndarray, above: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve a diagonally dominant tridiagonal system in linear time using the Thomas algorithm."""
    coefficients = []
    c_prime = d_prime = 0.0
    for lower, diag, upper, rhs in np.column_stack(
        [below, diagonal, above, target]
    ).tolist():
        pivot = diag - lower * c_prime
        c_prime = upper / pivot
        d_prime = (rhs - lower * d_prime) / pivot
        coefficients.append((c_prime, d_prime))
    reversed_solution = [0.0]
    for c_prime, d_prime in reversed(coefficients):
        reversed_solution.append(d_prime - c_prime * reversed_solution[-1])
    return np.array(reversed_solution[:0:-1])


def rake(
    amounts: np.ndarray,
    weeks: np.ndarray,
    week_totals: np.ndarray,
    months: np.ndarray,
    month_totals: np.ndarray,
    *,
    passes: int,
) -> np.ndarray:
    """Scale ``amounts`` to monthly and then weekly totals for ``passes`` rounds of iterative proportional fitting.

    ``weeks`` and ``months`` hold each amount's group labels. Months with a NaN total are skipped.
    """
    groupings = [
        np.unique(labels, return_inverse=True)[1] for labels in (months, weeks)
    ]
    for _ in range(passes):
        for group_ids, totals in zip(groupings, (month_totals, week_totals)):
            scaled = amounts / np.bincount(group_ids, amounts)[group_ids] * totals
            amounts = np.where(np.isnan(totals), amounts, scaled)
    return amounts


def simplify_line(x: np.ndarray, y: np.ndarray, *, tolerance: float) -> np.ndarray:
    """Return the indices kept by Douglas-Peucker, allowing a vertical error of ``tolerance`` times the y range."""
    threshold = tolerance * np.ptp(y)
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[[0, -1]] = True
    segments = [(0, len(x) - 1)]
    while segments:
        first, last = segments.pop()
        if last - first < 2:
            continue
        interior = slice(first + 1, last)
        slope = (y[last] - y[first]) / (x[last] - x[first])
        errors = np.abs(y[interior] - y[first] - slope * (x[interior] - x[first]))
        max_error_index = int(errors.argmax())
        if errors[max_error_index] > threshold:
            split_index = first + 1 + max_error_index
            keep_mask[split_index] = True
            segments += [(first, split_index), (split_index, last)]
    return np.flatnonzero(keep_mask).astype(np.int32)


def split_into_levels(heights: np.ndarray, *, cost: float) -> np.ndarray:
    """Detect change points and return the start index of each value's segment.

    The segmentation minimizes squared deviation from the segment means plus a penalty of ``cost`` per segment.
    """
    prefix_sums = np.append(0, np.cumsum(heights - heights.mean()))
    min_costs = np.zeros(len(prefix_sums))
    last_start = np.zeros(len(prefix_sums), dtype=int)
    for end in range(1, len(prefix_sums)):
        # Omit the total sum of squares because it is the same for every segmentation.
        candidate_costs = (
            min_costs[:end]
            + cost
            - (prefix_sums[end] - prefix_sums[:end]) ** 2 / np.arange(end, 0, -1)
        )
        min_costs[end], last_start[end] = (
            candidate_costs.min(),
            candidate_costs.argmin(),
        )
    segment_starts = np.zeros(len(heights))
    end = len(heights)
    while end:
        segment_starts[last_start[end] : end], end = last_start[end], last_start[end]
    return segment_starts
