"""A range coder for token ids whose model mixes predictions of three orders.

The ids of a block are cut into lanes that are coded side by side, one id of each
at a time, so every step is a few operations on whole arrays.  All lanes share one
model, which starts afresh with each block and learns from every step:

* order 0: how often each id has occurred;
* order 1: the id that last followed the present one;
* order 2: the id that last followed the present two.

Each guess weighs as much against order 0 as guesses of the same standing were right.  Encoder and decoder use the same whole-number arithmetic.
"""

from __future__ import annotations

import numpy as np

LANES = 1 << 14
#: Ids in a lane, at least, where there are enough.
LEAST_STEPS = 64
#: Weight of an occurrence against an id never seen, and of all occurrences, at most.
SEEN, ALL_SEEN = 16, 1 << 20
#: Places in the table of order-2 contexts.
PAIRS = 1 << 16
#: How often in a row a guess has to be right for the highest standing.
SURE = 3
#: Greatest part of a guess; lanes' totals stay below 2**32.
MOST = 1 << 29
#: Bits of an id.
BITS = 22
LARGEST = (1 << BITS) - 1
FULL, WORD = np.uint64(1 << 32), np.uint64(32)


def shape(n: int) -> tuple[int, int]:
    """Steps and lanes for ``n`` ids."""
    lanes = max(1, min(LANES, n // LEAST_STEPS))
    return -(-n // lanes), lanes


class Model:
    """What is known after some steps; ``size`` is one more than the largest id.

    Each lane's total is cut into a part for its order-2 guess, one for its order-1
    guess and one for every id.  An id takes the first part that is its own.
    """

    def __init__(self, size: int, lanes: int) -> None:
        self.counts = np.zeros(size, np.int64)
        self.new: list[np.ndarray] = []
        self.step = 0
        # The id that followed each context, and above it how often in a row it did.
        self.first, self.second = np.zeros(size, np.int32), np.zeros(PAIRS, np.int32)
        self.last = self.pair = np.zeros(lanes, np.int64)
        self.hits = np.ones((3, (SURE + 1) ** 2), np.int64)  # by standing: neither guess, order 1, order 2
        self._count()

    def _count(self) -> None:
        """Occurrences are counted at first after every step, then ever more rarely."""
        for ids in self.new:
            self.counts += np.bincount(ids, minlength=len(self.counts))
        self.new = []
        seen = int(self.counts.sum())
        self.weights = self.counts * min(SEEN * seen, ALL_SEEN) // max(seen, 1) + 1
        self.below = np.append(0, np.cumsum(self.weights))
        self.places = None

    def guess(self) -> None:
        """Both guesses for every lane, and where the parts after theirs begin."""
        first, second = self.first[self.last], self.second[self.pair]
        self.one, self.two = first & LARGEST, second & LARGEST
        self.one_sure, self.two_sure = first >> BITS, second >> BITS
        self.standing = self.one_sure * (SURE + 1) + self.two_sure
        odds = np.minimum(int(self.below[-1]) * self.hits[:0:-1] // self.hits[0], MOST) + 1
        ends = np.cumsum(odds, axis=0)
        self.after_two, self.after_one = ends[0][self.standing], ends[1][self.standing]
        self.total = self.after_one + self.below[-1]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the part that each lane's id takes."""
        one, two = ids == self.one, ids == self.two
        start = np.where(two, 0, np.where(one, self.after_two, self.after_one + self.below[ids]))
        return start, np.where(two, self.after_two, np.where(one, self.after_one - self.after_two, self.weights[ids]))

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose parts hold the places ``at``."""
        if self.places is None:  # only a decoder needs them
            self.places = np.repeat(np.arange(len(self.weights), dtype=np.int32), self.weights)
        other = self.places[np.maximum(at - self.after_one, 0)]
        return np.where(at < self.after_two, self.two, np.where(at < self.after_one, self.one, other))

    def learn(self, ids: np.ndarray) -> None:
        one, two = self.one == ids, self.two == ids
        if self.step < 16 or self.step % 4 == 0:
            hit = np.where(two, 2, one)
            self.hits += np.bincount(hit * (SURE + 1) ** 2 + self.standing, minlength=self.hits.size).reshape(self.hits.shape)
        self.first[self.last] = ids | np.minimum(self.one_sure + 1, SURE) * one << BITS
        self.second[self.pair] = ids | np.minimum(self.two_sure + 1, SURE) * two << BITS
        self.pair = (self.last * 637 ^ ids * 29) & PAIRS - 1
        self.last = ids
        self.new.append(ids)
        self.step += 1
        if self.step % 32 == 0 or self.step & (self.step - 1) == 0:
            self._count()


def encode(ids: np.ndarray) -> bytes:
    """The ids of one block, whole numbers from 0 to ``LARGEST``."""
    if not len(ids):
        return b""
    steps, lanes = shape(len(ids))
    rows = np.zeros(steps * lanes, np.int64)
    rows[: len(ids)] = ids
    rows = np.ascontiguousarray(rows.reshape(lanes, steps).T)
    model = Model(int(ids.max()) + 1, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max)
    words, n = np.zeros((lanes, steps + 1), np.uint64), np.zeros(lanes, np.int64)

    def add(amount: np.ndarray) -> np.ndarray:
        total = low + amount
        carried = np.flatnonzero(total < low)
        words[carried, n[carried] - 1] += np.uint64(1)
        return total

    for row in rows:
        model.guess()
        start, size = model.interval(row)
        unit = width // model.total.astype(np.uint64)
        low = add(unit * start.astype(np.uint64))
        width = unit * size.astype(np.uint64)
        out = np.flatnonzero(width < FULL)
        words[out, n[out]] = low[out] >> WORD
        n[out] += 1
        low[out] <<= WORD
        width[out] <<= WORD
        model.learn(row)
    low = add(np.full(lanes, FULL - np.uint64(1)))
    words[np.arange(lanes), n] = low >> WORD
    n += 1
    while (words >= FULL).any():
        words[:, :-1] += words[:, 1:] >> WORD
        words[:, 1:] &= FULL - np.uint64(1)
    used = np.arange(steps + 1) < n[:, None]
    return n.astype("<u4").tobytes() + words[used].astype("<u4").tobytes()


def decode(data: bytes, count: int, size: int) -> np.ndarray:
    """The ``count`` ids that ``encode`` was given, all of them below ``size``."""
    if not count:
        return np.zeros(0, np.int64)
    steps, lanes = shape(count)
    numbers = np.frombuffer(data, "<u4")
    n = numbers[:lanes].astype(np.int64)
    words = np.zeros((lanes, max(steps, int(n.max())) + 2), np.uint64)
    words[np.arange(words.shape[1]) < n[:, None]] = numbers[lanes:]
    model, rows = Model(size, lanes), np.empty((steps, lanes), np.int64)
    value, at = words[:, 0] << WORD | words[:, 1], np.full(lanes, 2)
    width = np.full(lanes, np.iinfo(np.uint64).max)
    for i in range(steps):
        model.guess()
        unit = width // model.total.astype(np.uint64)
        ids = rows[i] = model.find(np.minimum((value // unit).astype(np.int64), model.total - 1))
        start, part = model.interval(ids)
        value -= unit * start.astype(np.uint64)
        width = unit * part.astype(np.uint64)
        out = np.flatnonzero(width < FULL)
        value[out] = value[out] << WORD | words[out, at[out]]
        at[out] += 1
        width[out] <<= WORD
        model.learn(ids)
    return rows.T.reshape(-1)[:count]
