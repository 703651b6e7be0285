"""Links found in a block of pairs, reduced inside the task to what the result needs."""

from __future__ import annotations

import numpy as np


def spanning(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the least item that it is connected to by the given links.

    Linking each item to that one keeps the components and takes at most one
    edge for each item, however many links there are.
    """
    least = np.arange(count)
    while len(left):
        lower = np.minimum(least[left], least[right])
        before = least.copy()
        np.minimum.at(least, left, lower)
        np.minimum.at(least, right, lower)
        least = least[least]
        if np.array_equal(before, least):
            break
    return least
