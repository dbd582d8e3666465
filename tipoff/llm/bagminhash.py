"""BagMinHash: signatures whose agreement estimates weighted Jaccard similarity.

Every element of a multiset owns Poisson processes over a plane of time and
weight. Its weight axis is cut at powers of two, one process per piece, and
a point lies at a weight level that halving its piece again and again would
lead to. An element of weight w shows its points up to level w. Each point
falls into one slot of the signature, and each slot keeps its earliest point.
Two multisets agree in a slot with a chance equal to the sum of the smaller
weights over the sum of the larger ones.
"""

from __future__ import annotations

import numpy as np

from tipoff.llm.text import BASE, mix
from tipoff.session import ship_with_tasks

ship_with_tasks(__name__)

SLOTS = 64


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from 64-bit hashes."""
    return ((x >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53


def _points(bag: np.ndarray, element: np.ndarray, weight: np.ndarray, until: np.ndarray,
            slots: int, best: np.ndarray) -> None:
    """Put every visible point earlier than its bag's ``until`` into ``best``."""
    low = 0
    while len(bag):
        high = max(1, 2 * low)
        seed, owner, levels, reach = mix(element + mix(np.full(1, high, np.uint64))), bag, weight, until[bag]
        time = np.zeros(len(bag))
        while len(owner):
            seed = mix(seed + BASE)
            chance = _uniform(seed)
            near = chance > np.exp((time - reach) * (high - low))
            seed, owner, levels, reach = seed[near], owner[near], levels[near], reach[near]
            time = time[near] - np.log(chance[near]) / (high - low)
            place = mix(seed ^ BASE)
            level = low + 1 + (place >> np.uint64(32)).astype(np.int64) % (high - low)
            shown = level <= levels
            slot = (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % slots
            np.minimum.at(best, owner[shown] * slots + slot[shown], time[shown])
        more = weight > high
        bag, element, weight = bag[more], element[more], weight[more]
        low = high


def signatures(elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """One row of ``slots`` point times per bag.

    ``elements`` holds the distinct element hashes of all bags in order,
    ``weights`` their whole-number weights and ``sizes`` the elements per bag.
    Points are drawn up to a time by which all slots should be filled; bags
    with an empty slot are drawn again up to twice that time. Empty bags get
    infinite times.
    """
    bag = np.repeat(np.arange(len(sizes)), sizes)
    total = np.bincount(bag, weights, minlength=len(sizes))
    best = np.full(len(sizes) * slots, np.inf)
    until = (np.log(slots) + 3) * slots / np.maximum(total, 1)
    open_bags = total > 0
    while open_bags.any():
        chosen = open_bags[bag]
        _points(bag[chosen], elements[chosen], weights[chosen], until, slots, best)
        open_bags &= np.isinf(best.reshape(-1, slots)).any(axis=1)
        until *= 2
    return best.reshape(-1, slots)
