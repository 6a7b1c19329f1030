"""Splits texts into the pieces that a byte-level tokenizer encodes one by one.

The boundaries are those of the common split pattern for byte-level BPE
(contractions, runs of letters, of digits and of other signs, each with one
leading space, and white space), found without a regex: every character gets a
class, and a small automaton reads the classes.  What the automaton does over a
stretch of text is a function from its state before to its state after, and such
functions compose associatively.  So the text is cut into equal rows, all rows
are read side by side, and each row's function gives the next row's first state.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from encore.llm.text_bytes import span_hash

# Text to split and look up at a time.  The arrays for it are up to a hundred times as large.
SPLIT_BYTES = 1 << 18

# Classes of characters.
LETTER, NUMBER, OTHER, SPACE = range(4)
# Unicode's White_Space characters.
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Contractions that are pieces of their own: an apostrophe and one of these.
SUFFIXES = ["s", "t", "re", "ve", "m", "ll", "d"]

# What the automaton reads.  INNER: white space that more white space, or the
# text's end, follows; JOINS: a last space, which belongs to the next piece;
# ALONE: another last white space; SHORT and LONG: an apostrophe before a
# suffix of one or two letters.
INNER, JOINS, ALONE, SHORT, LONG = range(3, 8)
SYMBOLS = 8
# Its states: what the current piece is.  FRESH: the next character starts one.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, JOINED, IN_SPACE, ONE_LEFT, TWO_LEFT = range(8)
STATES = 8


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the character starts a piece."""
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, INNER: IN_SPACE}
    if symbol in runs:
        return runs[symbol], state != runs[symbol] and not (state == JOINED and symbol != INNER)
    if symbol in (JOINS, ALONE):
        return (JOINED if symbol == JOINS else FRESH), True
    if state in (IN_OTHERS, JOINED):
        return IN_OTHERS, False
    return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True


@lru_cache(None)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    major = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((major.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE] = SPACE
    return table


@lru_cache(None)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every function from state to state that some text has.

    Returns ``then[f * SYMBOLS + symbol]``, the function of f's text with one more
    symbol; ``after[f, state]``; and ``starts[symbol, state]``.
    """
    step = [[_step(s, x)[0] for s in range(STATES)] for x in range(SYMBOLS)]
    known, then = {tuple(range(STATES)): 0}, []
    queue = list(known)
    for f in queue:
        for x in range(SYMBOLS):
            g = tuple(step[x][s] for s in f)
            if g not in known:
                known[g] = len(known)
                queue.append(g)
            then.append(known[g])
    return np.array(then), np.array(queue, np.uint8), np.array([[_step(s, x)[1] for s in range(STATES)] for x in range(SYMBOLS)])


def _states_before(symbols: np.ndarray, width: int = 256) -> np.ndarray:
    """The automaton's state before each symbol."""
    then, after, _ = _functions()
    rows = -(-len(symbols) // width)
    grid = np.zeros(rows * width, np.uint8)
    grid[:len(symbols)] = symbols
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    so_far = np.zeros((width, rows), np.int64)
    function = np.zeros(rows, np.int64)
    for i in range(width):
        so_far[i] = function
        function = then[function * SYMBOLS + grid[i]]
    state, entry = FRESH, np.zeros(rows, np.uint8)
    for i, f in enumerate(function.tolist()):
        entry[i] = state
        state = after[f, state]
    return after[so_far, entry].T.reshape(-1)[:len(symbols)]


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where pieces start, and the number of pieces before each row.

    ``data`` holds valid UTF-8; ``offsets`` are as in ``text_bytes``.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kind = character_classes()[points]
    row_start = np.zeros(len(points) + 1, bool)
    row_start[np.searchsorted(at, offsets)] = True
    last_of_row = row_start[1:]
    symbols = kind.copy()
    space = kind == SPACE
    final = space[:-1] & ~space[1:] & ~last_of_row[:-1]
    final = np.append(final, False)
    symbols[final] = np.where(points[final] == 32, JOINS, ALONE)

    # An apostrophe starts a contraction only where no piece can hold it already;
    # the automaton knows that, so only the suffix is looked up here.
    quotes = np.flatnonzero(points == 39)
    padded = np.append(points, [0, 0])
    inside_1 = ~last_of_row[quotes]
    inside_2 = inside_1 & ~np.append(last_of_row, True)[quotes + 1]
    for suffix in SUFFIXES:
        found = inside_1 if len(suffix) == 1 else inside_2
        for i, letter in enumerate(suffix):
            found = found & (padded[quotes + 1 + i] == ord(letter))
        symbols[quotes[found]] = SHORT if len(suffix) == 1 else LONG

    # A row starts afresh whatever the row before ended with.
    state = _states_before_rows(symbols, row_start[:-1])
    starts = _functions()[2][symbols, state] | row_start[:-1]
    begin = at[starts]
    return begin, np.searchsorted(begin, offsets)


def _states_before_rows(symbols: np.ndarray, row_start: np.ndarray) -> np.ndarray:
    """As ``_states_before``, with state FRESH where a row starts.

    A last white space other than a blank leaves the automaton fresh, so one such
    symbol is put before each row and taken out of the answer again.
    """
    rows = np.flatnonzero(row_start)
    spread = np.insert(symbols, rows, ALONE)
    return np.delete(_states_before(spread), rows + np.arange(len(rows)))


class PieceCache:
    """Token ids of pieces, kept from batch to batch in a table of fixed size.

    ``encode`` turns a list of distinct pieces into their ids.  A piece is known by
    a 64-bit hash of its bytes.  Pieces over ``longest`` bytes, for which different ones
    with the same hash can be built, are compared by their bytes and not kept.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], slots: int = 1 << 20, longest: int = 64):
        self.encode, self.longest, self.mask = encode, longest, np.uint64(slots - 1)
        self.keys = np.zeros(slots, np.uint64)
        self.first = np.zeros(slots, np.int64)
        self.count = np.zeros(slots, np.int32)
        self.ids = np.zeros(slots * 4, np.int32)
        self.used = 0

    def lookup(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces one after another, and the number of ids of each."""
        codes = span_hash(data.astype(np.uint64) + np.uint64(1), begin, end)
        codes |= np.uint64(1) << np.uint64(63)  # 0 marks an empty slot
        long = end - begin > self.longest
        if long.any():
            # Small numbers, which no hash can equal.
            numbers: dict[bytes, int] = {}
            codes[long] = [numbers.setdefault(data[a:b].tobytes(), len(numbers)) for a, b in zip(begin[long].tolist(), end[long].tolist())]
        slot = (codes & self.mask).astype(np.int64)
        missed = np.flatnonzero((self.keys[slot] != codes) | long)
        first, count = self.first[slot], self.count[slot]
        extra: list[int] = []
        if len(missed):
            _, one, back = np.unique(codes[missed], return_index=True, return_inverse=True)
            one = missed[one]
            raw = data.tobytes()
            found = self.encode([raw[a:b] for a, b in zip(begin[one].tolist(), end[one].tolist())])
            sizes = np.fromiter(map(len, found), np.int32, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum()))
            starts = np.cumsum(sizes) - sizes
            first[missed], count[missed] = starts[back] + len(self.ids), sizes[back]
            extra = flat
        ids = self._gather(first, count, extra)
        if len(missed):
            self._keep(codes[one], slot[one], flat, starts, sizes, end[one] - begin[one] <= self.longest)
        return ids, count

    def _gather(self, first, count, extra) -> np.ndarray:
        ends = np.cumsum(count, dtype=np.int64)
        where = np.repeat(first - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)
        if not len(extra):
            return self.ids[where]
        new = where >= len(self.ids)
        out = self.ids[np.where(new, 0, where)]
        out[new] = extra[where[new] - len(self.ids)]
        return out

    def _keep(self, codes, slot, flat, starts, sizes, short) -> None:
        if self.used + len(flat) > len(self.ids):
            self.keys[:] = 0
            self.used = 0
        if len(flat) > len(self.ids):
            return
        self.ids[self.used:self.used + len(flat)] = flat
        self.keys[slot[short]], self.first[slot[short]], self.count[slot[short]] = (
            codes[short], starts[short] + self.used, sizes[short])
        # Where two pieces met in a slot, numpy keeps the last of each assignment,
        # so the three arrays agree.
        self.used += len(flat)
