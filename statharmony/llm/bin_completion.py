"""Packing counts of item sizes into as few bins as possible.

The search completes one bin at a time around the largest item left. It looks
only at fillings that no other filling dominates, gives up a branch once its
waste rules out a better packing, and starts from the best-fit solution. Items
of one size are alike, so a filling is applied as often as the counts allow;
the work depends on the number of sizes, not on the number of items.
"""

from __future__ import annotations

import numpy as np

#: Fillings looked at for one bin, and steps of the search, before the best packing so far is taken.
MAX_FILLINGS = 24
MAX_STEPS = 4_000

#: A filling (sizes, largest first) and the number of bins that have it.
Packing = list[tuple[tuple[int, ...], int]]


def fewest_bins(counts: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below. ``counts[s]`` is the
    number of items of size s."""
    sizes = np.arange(capacity + 1)
    items, total = np.cumsum(counts), np.cumsum(counts * sizes)
    half = capacity // 2
    best = -(-int(total[-1]) // capacity)
    for small in range(1, half + 1):
        alone = int(items[capacity] - items[capacity - small])
        large = int(items[capacity - small] - items[half])
        room = large * capacity - int(total[capacity - small] - total[half])
        rest = int(total[half] - total[small - 1])
        best = max(best, alone + large + max(0, -(-(rest - room) // capacity)))
    return best


def largest_fitting(counts: np.ndarray, room: int) -> int:
    """Largest size of an item left that fits into ``room``; 0 if none does."""
    fits = np.flatnonzero(counts[:room + 1])
    return int(fits[-1]) if len(fits) else 0


def dominated(filling: tuple[int, ...], other: tuple[int, ...]) -> bool:
    """Whether the items of ``filling`` fit into the places of those of ``other``."""
    rooms = list(other)
    for size in filling:
        place = min((k for k, room in enumerate(rooms) if room >= size), key=rooms.__getitem__, default=None)
        if place is None:
            return False
        rooms[place] -= size
    return True


def fillings(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from the items left, least waste first."""
    found: list[tuple[int, ...]] = []
    sizes = np.flatnonzero(counts[:room + 1])[::-1]
    sizes = sizes[sizes > 0]
    have = counts > 0
    # exact fillings by one, two or three items
    if len(sizes) and sizes[0] == room:
        return [(room,)]
    for a in sizes[:4 * MAX_FILLINGS]:
        left = room - int(a)
        if left <= a and have[left] and (left != a or counts[a] > 1):
            found.append((int(a), left))
            if len(found) >= MAX_FILLINGS:
                break
    if not found:
        for a in sizes[:MAX_FILLINGS]:
            left = room - int(a)
            b = sizes[(sizes <= min(a, left)) & (sizes * 2 >= left)]
            c = left - b
            good = np.flatnonzero(have[c] & (c > 0))
            for k in good[:2]:
                items = (int(a), int(b[k]), int(c[k]))
                if all(counts[x] >= items.count(x) for x in items):
                    found.append(items)
    # greedy completions after each first item
    for a in sizes[:MAX_FILLINGS]:
        items, left = [int(a)], room - int(a)
        counts[a] -= 1
        while size := largest_fitting(counts, left):
            take = min(int(counts[size]), left // size)
            items += [size] * take
            counts[size] -= take
            left -= size * take
        for x in items:
            counts[x] += 1
        found.append(tuple(items))
    unique = sorted(set(found), key=lambda f: (room - sum(f), len(f), [-x for x in f]))[:MAX_FILLINGS]
    kept: list[tuple[int, ...]] = []
    for filling in unique:
        if not any(dominated(filling, k) for k in kept):
            kept.append(filling)
    return kept or [()]


def apply(counts: np.ndarray, filling: tuple[int, ...]) -> int:
    """Take ``filling`` out of ``counts`` as often as it goes; returns how often."""
    used = np.bincount(filling, minlength=len(counts))
    sizes = np.flatnonzero(used)
    times = int((counts[sizes] // used[sizes]).min())
    counts -= used * times
    return times


def best_fit(counts: np.ndarray, capacity: int) -> Packing:
    """Bins filled one after the other with the largest items that fit."""
    left, packing = counts.copy(), []
    while size := largest_fitting(left, capacity):
        trial, items, room = left.copy(), [], capacity
        while size := largest_fitting(trial, room):
            items.append(size)
            trial[size] -= 1
            room -= size
        packing.append((tuple(items), apply(left, tuple(items))))
    return packing


def n_bins(packing: Packing) -> int:
    return sum(times for _, times in packing)


def pack(counts: np.ndarray, capacity: int, max_steps: int = MAX_STEPS) -> Packing:
    """Pack ``counts[s]`` items of each size s (1 to ``capacity``) into bins of
    ``capacity``. Returns the proven optimum or, after ``max_steps``, the best
    packing found; every item is placed either way."""
    counts = np.asarray(counts, np.int64).copy()
    counts[0] = 0
    total = int((counts * np.arange(capacity + 1)).sum())
    goal, best = fewest_bins(counts, capacity), best_fit(counts, capacity)
    # one frame for each open bin: items left, waste so far, fillings to try, packing so far
    frames: list[tuple[np.ndarray, int, list[tuple[int, ...]], Packing]] = []

    def open_bin(left: np.ndarray, waste: int, so_far: Packing) -> None:
        size = largest_fitting(left, capacity)
        left[size] -= 1
        ways = [(size, *f) for f in fillings(left, capacity - size)]
        left[size] += 1
        frames.append((left, waste, ways[::-1], so_far))

    if total and n_bins(best) > goal:
        open_bin(counts, 0, [])
    steps = 0
    while frames and steps < max_steps and n_bins(best) > goal:
        left, waste, ways, so_far = frames[-1]
        if not ways:
            frames.pop()
            continue
        steps += 1
        filling = ways.pop()
        rest = left.copy()
        times = apply(rest, filling)
        wasted = waste + times * (capacity - sum(filling))
        packing = [*so_far, (filling, times)]
        if not rest.any():
            if n_bins(packing) < n_bins(best):
                best = packing
        elif wasted <= (n_bins(best) - 1) * capacity - total:
            open_bin(rest, wasted, packing)
    return best
