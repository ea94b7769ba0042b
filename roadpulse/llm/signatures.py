"""BagMinHash signatures: weighted Jaccard similarity as a share of equal registers.

Each element of a bag drives Poisson processes that are the same in every bag. The weight axis is
cut into doubling intervals [0, 1), [1, 2), [2, 4), ..., each with its own process whose rate is
the interval's length. A point has a time, a register and a height on the weight axis; it counts
in a bag whose weight for the element is above its height. A register keeps its earliest point.
Two bags agree in a register with a probability equal to their weighted Jaccard similarity.

Points come in order of time, so an element stops as soon as its next point is later than the
latest register of its bag. A bag of n elements takes about n + m log m points for m registers, not n * m.
"""

from __future__ import annotations

import numpy as np

from roadpulse.llm.hashing import mix, multipliers

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def bag_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, bags: int, registers: int) -> np.ndarray:
    """Signature of each of ``bags`` bags: a ``bags x registers`` array of 64-bit values.

    ``owner``, ``element`` and ``weight`` (whole, above 0) are parallel arrays with one entry for
    each distinct element of a bag. Registers of empty bags are all equal to each other.
    """
    earliest = np.full(bags * registers, np.inf)
    latest = np.full(bags, np.inf)
    level = 0
    while len(owner):
        low, length = (0, 1) if level == 0 else (1 << level - 1, 1 << level - 1)
        above = weight > low
        owner, element, weight = owner[above], element[above], weight[above]
        bag, top, time = owner, weight, np.zeros(len(owner))
        seed = mix(element ^ multipliers(level + 1)[-1])
        drawn, draws = 0, 1
        while len(bag):
            count = np.arange(drawn + 1, drawn + draws + 1, dtype=np.uint64) * _STEP
            x = mix(seed[:, None] + count)
            times = time[:, None] + np.cumsum(-np.log1p(-_uniform(x)), axis=1) / length
            row, column = np.nonzero(times < latest[bag][:, None])
            y = mix(x[row, column] + _STEP)
            if length > 1 or low:
                counts = low + _uniform(mix(y)) * length < top[row]
                row, column, y = row[counts], column[counts], y[counts]
            register = ((y >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
            np.minimum.at(earliest, bag[row] * registers + register.astype(np.int64), times[row, column])
            latest = earliest.reshape(bags, registers).max(axis=1)
            time = times[:, -1]
            on = time < latest[bag]
            bag, top, time, seed = bag[on], top[on], time[on], seed[on]
            drawn, draws = drawn + draws, min(draws * 2, 64)
        level += 1
    return earliest.view(np.uint64).reshape(bags, registers)


def band_hashes(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` registers: a ``bags x bands`` array."""
    bags, registers = signatures.shape
    bands = registers // rows
    parts = signatures[:, : bands * rows].reshape(bags, bands, rows)
    return mix((parts * multipliers(rows)).sum(axis=2, dtype=np.uint64) + multipliers(bands))
