"""External induced sorting of the suffixes of a text, with common prefixes.

Suffixes followed by a larger one are "rising", others "falling".  The rising ones
right after a falling one are seeds.  Sorted seeds induce the order of all falling
suffixes in one sweep, and those the order of all rising ones in a second sweep.
The seeds themselves are sorted by naming what lies between them and ordering the
shorter text of names in the same way.  The tuples of a sweep (position, common
prefix with the tuple before) wait in bucket queues that spill to disk.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np

from hirelytics.llm.words import mix, powers, prefix_sums, range_sums

#: Longest common prefix that is told apart from longer ones.
MOST_PREFIX = 254
#: Bytes of waiting tuples that a queue keeps in memory.
QUEUE_MEMORY = 48 << 20
#: Tuples that one step handles at most, about.
BATCH = 1 << 18
#: A text of names is ordered by sweeps if its names recur this often on average.
LEAST_RECURRENCE = 200


class TupleQueue:
    """First-in, first-out queues of tuples, one for each first symbol.  Tuples are
    pushed in the order of their suffixes, so each queue is always sorted and taking
    symbols in order makes a priority queue.  Beyond ``memory`` bytes, tuples wait in
    a temporary file without a name, which vanishes with the queue."""

    def __init__(self, memory: int = QUEUE_MEMORY):
        self.waiting: dict[int, deque] = defaultdict(deque)
        self.memory, self.held, self.file = memory, 0, None

    def push(self, symbol: int, places: np.ndarray, prefixes: np.ndarray) -> None:
        size = places.nbytes + prefixes.nbytes
        if self.held + size > self.memory:
            self.file = self.file or tempfile.TemporaryFile()
            start = self.file.seek(0, 2)
            self.file.write(places.tobytes() + prefixes.tobytes())
            self.waiting[symbol].append((start, len(places), places.dtype))
        else:
            self.held += size
            self.waiting[symbol].append((places, prefixes))

    def take(self, symbol: int, last: bool = False) -> tuple[np.ndarray, np.ndarray] | None:
        """The oldest (or the last) tuples of a symbol, about BATCH of them in their
        order; None if there are none."""
        waiting, found, size = self.waiting.get(symbol), [], 0
        while waiting and size < BATCH:
            item = waiting.pop() if last else waiting.popleft()
            if len(item) == 2:
                self.held -= item[0].nbytes + item[1].nbytes
            else:
                start, count, kind = item
                self.file.seek(start)
                item = (np.frombuffer(self.file.read(count * kind.itemsize), kind),
                        np.frombuffer(self.file.read(count), np.uint8))
            found.append(item)
            size += len(item[0])
        if not found:
            return None
        found = found[::-1] if last else found
        return tuple(map(np.concatenate, zip(*found))) if len(found) > 1 else found[0]


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Least value of each range of places (both ends included)."""
    size = last - first + 1
    level = np.frexp(size)[1] - 1
    table = [values]
    for k in range(int(level.max(initial=0))):
        table.append(np.minimum(table[-1][:-(1 << k)], table[-1][1 << k:]))
    out = np.empty(len(first), values.dtype)
    for k, row in enumerate(table):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(row[first[at]], row[last[at] - (1 << k) + 1])
    return out


class SuffixSorter:
    """Sorts the suffixes of an array of symbols 0, 1, ...; the last symbol must be 0,
    and no 0 may follow another."""

    def __init__(self, text: np.ndarray, memory: int = QUEUE_MEMORY):
        self.text, self.memory = text, memory
        self.kind = np.int32 if len(text) < 1 << 31 else np.int64
        # Sums for comparing ranges; too many for the memory, they lie in a file.
        if 8 * len(text) > memory:
            self.sums = np.memmap(tempfile.TemporaryFile(), np.uint64, shape=len(text) + 1)
        else:
            self.sums = np.zeros(len(text) + 1, np.uint64)
        for low in range(0, len(text), 1 << 20):
            part = mix(text[low:low + (1 << 20)].astype(np.uint64) + np.uint64(1))
            self.sums[low + 1:low + 1 + len(part)] = prefix_sums(part, low) + self.sums[low]

    def _hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return range_sums(self.sums, start, end)

    def prefixes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix lengths of pairs of suffixes, up to MOST_PREFIX."""
        low, high = np.minimum(a, b).astype(np.int64), np.maximum(a, b).astype(np.int64)
        # Sums of the earlier range, moved to the later one, can be compared directly.
        move, low_sum, high_sum = powers(high - low), self.sums[low], self.sums[high]
        known = np.zeros(len(a), np.int64)
        for step in (128, 64, 32, 16, 8, 4, 2, 1):
            longer = known + step
            i = np.flatnonzero((high + longer <= len(self.text)) & (longer <= MOST_PREFIX))
            same = ((self.sums[low[i] + longer[i]] - low_sum[i]) * move[i]
                    == self.sums[high[i] + longer[i]] - high_sum[i])
            known[i[same]] += step
        return known.astype(np.uint8)

    def seeds(self) -> np.ndarray:
        """Places of rising suffixes right after a falling one, and the last place."""
        text = self.text
        changes = np.flatnonzero(text[1:] != text[:-1])
        rises = text[changes + 1] > text[changes]
        # The direction of a place is that of the next change.
        turns = np.flatnonzero(rises[1:] & ~rises[:-1])
        return np.append(changes[turns] + 1, len(text) - 1)

    def _sweep(self, rising: bool, given, prefixes: bool) -> TupleQueue:
        """One pass over the symbols, upwards or downwards.  ``given(symbol)`` yields the
        sorted tuples of the other type.  Whatever is scanned induces the suffix one
        place before it, if that has the type that is wanted."""
        text, queue, done = self.text, TupleQueue(self.memory), TupleQueue(self.memory)
        count = int(text.max()) + 1
        # For each symbol the least common prefix scanned since its last new tuple.
        since = np.full(count if prefixes else 0, -1, np.int16)

        def scan(places: np.ndarray, shared: np.ndarray, symbol: int, own: bool) -> None:
            before = places - 1
            symbols = text[before]
            wanted = (symbols > symbol) if rising else (symbols < symbol)
            if own:
                wanted |= symbols == symbol
            at = np.flatnonzero(wanted & (places > 0))
            if prefixes:
                lowest = int(shared.min())
            if len(at):
                order = np.argsort(symbols[at], kind="stable")
                at = at[order]
                symbols = symbols[at]
                heads = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
                ends = np.append(heads[1:], len(at))
                new = np.zeros(len(at), np.uint8)
                if prefixes:
                    first = np.concatenate(([0], at[:-1] + 1))
                    first[heads] = 0
                    least = range_minima(shared, first, at).astype(np.int16)
                    least[heads] = np.minimum(least[heads], since[symbols[heads]])
                    new = np.minimum(least + 1, MOST_PREFIX).astype(np.uint8)
                    tails = at[ends - 1] + 1
                    rest = np.full(len(tails), MOST_PREFIX + 1, np.int16)
                    open_end = np.flatnonzero(tails < len(shared))
                    rest[open_end] = range_minima(shared, tails[open_end], np.full(
                        len(open_end), len(shared) - 1))
                    np.minimum(since, lowest, out=since)
                    since[symbols[heads]] = rest
                found = before[at].astype(self.kind)
                for a, b in zip(heads, ends):
                    queue.push(int(symbols[a]), found[a:b], new[a:b])
            elif prefixes:
                np.minimum(since, lowest, out=since)

        for symbol in range(count) if rising else range(count - 1, -1, -1):
            latest = None
            while (batch := queue.take(symbol)) is not None:
                scan(*batch, symbol, True)
                done.push(symbol, *batch)
                latest = batch[0][-1:]
            for places, shared in given(symbol):
                if prefixes and latest is not None:
                    shared = shared.copy()
                    shared[:1] = self.prefixes(latest, places[:1])
                latest = None
                scan(places, shared, symbol, False)
        return done

    def _sorted(self, seeds: np.ndarray, shared: np.ndarray | None) -> tuple[TupleQueue, TupleQueue]:
        """Falling suffixes in order and rising ones in reverse, from seeds in order."""
        symbols = self.text[seeds]
        bounds = np.searchsorted(symbols, np.arange(int(self.text.max()) + 2))
        prefixes = shared is not None
        shared = shared if prefixes else np.zeros(len(seeds), np.uint8)
        falling = self._sweep(True, lambda s: [(seeds[bounds[s]:bounds[s + 1]],
                                                shared[bounds[s]:bounds[s + 1]])]
                              if bounds[s] < bounds[s + 1] else [], prefixes)
        kept = TupleQueue(self.memory)

        def backwards(symbol: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            above = np.zeros(1, np.uint8)
            while (batch := falling.take(symbol, last=True)) is not None:
                places, common = batch
                yield places[::-1], np.concatenate((above, common[:0:-1]))
                above = common[:1]
                kept.push(symbol, places[::-1], common[::-1])

        # The last suffix, a lone 0, has nothing behind it that could induce it.
        return kept, self._sweep(False, backwards, prefixes)

    def order_seeds(self) -> np.ndarray:
        """The seeds in the order of their suffixes."""
        seeds = self.seeds()
        if len(seeds) < 2:
            return seeds
        # A first round of sweeps from seeds ordered by one symbol sorts what lies between.
        rough = seeds[np.argsort(self.text[seeds], kind="stable")]
        _, rising = self._sorted(rough, None)
        is_seed = np.zeros(len(self.text), bool)
        is_seed[seeds[:-1]] = True
        found = [seeds[-1:]]
        for symbol in range(int(self.text.max()) + 1):
            while (batch := rising.take(symbol, last=True)) is not None:
                places = batch[0][::-1]
                found.append(places[is_seed[places]])
        found = np.concatenate(found).astype(np.int64)
        number = np.zeros(len(self.text), self.kind)
        number[seeds] = np.arange(len(seeds))
        end = np.append(seeds[1:] + 1, len(self.text))[number[found]]
        marks = self._hashes(found, end)
        names = np.cumsum(np.concatenate(([0], (marks[1:] != marks[:-1])
                                          | (np.diff(end - found) != 0))))
        text = np.empty(len(seeds), np.int64)
        text[number[found]] = names
        if names[-1] + 1 == len(names):
            return found
        return seeds[order_names(text, self.memory)]

    def buckets(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All suffixes in order, in runs of (places, common prefixes with the suffix
        before).  A run's first prefix is 0 where its first symbol is new."""
        seeds = self.order_seeds()
        shared = np.zeros(len(seeds), np.uint8)
        shared[1:] = self.prefixes(seeds[:-1], seeds[1:])
        falling, rising = self._sorted(seeds, shared)
        before = np.array([len(self.text) - 1])
        yield before, np.zeros(1, np.uint8)
        for symbol in range(int(self.text.max()) + 1):
            while (batch := falling.take(symbol, last=True)) is not None:
                places, common = batch[0][::-1], batch[1][::-1]
                yield places, common
                before = places[-1:]
            above = None
            while (batch := rising.take(symbol, last=True)) is not None:
                places, common = batch[0][::-1], np.append(np.uint8(0), batch[1][:0:-1])
                if above is not None:
                    common[0] = above
                elif before is not None:
                    common[:1] = self.prefixes(before, places[:1])
                yield places, common
                above = batch[1][0]
            before = None


def order_names(names: np.ndarray, memory: int) -> np.ndarray:
    """The suffixes of a text of names in order.  Its last name is 0 and unique.
    Names that recur often are worth another round of sweeps; else few suffixes stay
    equal, and comparing twice as many names each time ends soon."""
    if len(names) > LEAST_RECURRENCE * (int(names.max()) + 1):
        found = np.concatenate([places for places, _ in SuffixSorter(names, memory).buckets()])
        return found.astype(np.int64)
    rank, step = names, 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        keys = rank * (len(rank) + 2) + after
        order = np.argsort(keys)
        new = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] + 1 == len(new):
            return order
        step *= 2


def repeated_starts(text: np.ndarray, size: int, memory: int = QUEUE_MEMORY) -> np.ndarray:
    """For each place of a text of symbols, whether the ``size`` symbols from there
    (at most MOST_PREFIX) also start at another place."""
    out = np.zeros(len(text), bool)
    last = np.zeros(1, np.int64)
    for places, common in SuffixSorter(text, memory).buckets():
        hits = common >= size
        out[places[hits]] = True
        out[np.concatenate((last, places[:-1]))[hits]] = True
        last = places[-1:]
    return out
