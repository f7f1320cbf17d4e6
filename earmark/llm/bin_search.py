"""Packing counted lengths into as few bins as possible by local search.

Pieces of one length are interchangeable, so a packing is kept as bin types: a
type lists the lengths in a bin, with the number of bins of that type. Its size
depends on how many different lengths there are and not on how many pieces, and
one exchange between two types changes all their bins at once.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

Bin = tuple[int, ...]

# Pieces taken from one bin and given for them by the other: a move, one for one, and two for one either way.
EXCHANGES = ((0, 1), (1, 1), (1, 2), (2, 1))


def best_fit(lengths: Counter[int], capacity: int) -> Counter[Bin]:
    """Longest pieces first, each into the fullest bin that still has room for it."""
    by_room: dict[int, Counter[Bin]] = {}
    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            room = min((r for r in by_room if r >= length), default=capacity)
            opened = by_room.get(room, Counter({(): left}))
            kind, bins = next(iter(opened.items()))
            each = min(room // length, left)
            bins = min(bins, left // each)
            opened[kind] -= bins
            if not opened[kind]:
                del opened[kind]
            if not opened:
                by_room.pop(room, None)
            by_room.setdefault(room - each * length, Counter())[kind + (length,) * each] += bins
            left -= bins * each
    return sum(by_room.values(), Counter())


@lru_cache(maxsize=100_000)
def _choices(kind: Bin) -> tuple[dict[int, Bin], dict[int, Bin], dict[int, Bin]]:
    """What a bin can give up, by total length: nothing, one piece or two."""
    count = Counter(kind)
    distinct = sorted(count)
    two = {a + b: (b, a) for i, a in enumerate(distinct) for b in distinct[i:] if a != b or count[a] > 1}
    return {0: ()}, {a: (a,) for a in distinct}, two


def _swapped(kind: Bin, out: Bin, into: Bin) -> Bin:
    rest = list(kind)
    for length in out:
        rest.remove(length)
    return tuple(sorted(rest + list(into), reverse=True))


def _filling(fuller: Bin, emptier: Bin, room: int) -> tuple[Bin, Bin] | None:
    """An exchange after which ``fuller`` has no room left."""
    ours, theirs = _choices(fuller), _choices(emptier)
    for n, m in EXCHANGES:
        for total, out in ours[n].items():
            if total + room in theirs[m]:
                return out, theirs[m][total + room]
    return None


def _raising(fuller: Bin, emptier: Bin, room: int) -> tuple[int, Bin, Bin] | None:
    """The exchange that fills ``fuller`` the most without an overflow."""
    ours, theirs = _choices(fuller), _choices(emptier)
    found = [
        (given - total, out, into)
        for n, m in EXCHANGES
        for total, out in ours[n].items()
        for given, into in theirs[m].items()
        if 0 < given - total <= room
    ]
    return max(found, default=None)


def local_search(bins: Counter[Bin], capacity: int, most_exchanges: int = 2_000) -> Counter[Bin]:
    """Exchange pieces between bins with room until bins empty and no fewer can hold everything.

    The emptiest bins give to fuller ones: a move, one piece for one, or two for
    one. Each exchange raises the sum of squared fills, so none is ever undone.
    The search ends at the least possible number of bins, when no exchange is
    left, or after ``most_exchanges``; pieces are never lost, whenever it ends.
    """
    done = Counter({kind: n for kind, n in bins.items() if sum(kind) == capacity})
    loose = Counter({kind: n for kind, n in bins.items() if sum(kind) < capacity})
    least = -(-sum(sum(kind) * n for kind, n in bins.items()) // capacity)
    total = bins.total()
    for _ in range(most_exchanges):
        if total <= least or not loose:
            break
        giver = min(loose, key=lambda kind: (sum(kind), kind))
        takers = sorted((kind for kind in loose if kind != giver or loose[kind] > 1), key=lambda kind: (-sum(kind), kind))
        exchange = None
        for taker in takers:
            if found := _filling(taker, giver, capacity - sum(taker)):
                exchange = taker, *found
                break
        else:
            raised = [(2 * found[0] * (sum(taker) - sum(giver) + found[0]), taker, *found[1:]) for taker in takers if (found := _raising(taker, giver, capacity - sum(taker)))]
            if raised:
                exchange = max(raised)[1:]
        if exchange is None:
            done[giver] += loose.pop(giver)
            continue
        taker, out, into = exchange
        times = loose[giver] // 2 if taker == giver else min(loose[giver], loose[taker])
        loose.subtract({giver: times})
        loose.subtract({taker: times})
        for kind in (_swapped(taker, out, into), _swapped(giver, into, out)):
            if kind:
                (done if sum(kind) == capacity else loose)[kind] += times
            else:
                total -= times
        loose = +loose
    return done + loose
