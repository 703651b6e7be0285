"""Packing of token sequences into fixed windows by minimum bin slack.

Texts longer than a window are cut into full windows; what remains of each
text waits in its task.  The remainders are then packed window by window: the
longest one opens a window, and a subset-sum search over the remaining lengths,
held as the bits of one integer, finds those that fill it closest to capacity.

Every task packs the texts it reads, so nothing is shuffled and no key can be
hot.  A task holds at most ``HELD_TOKENS`` waiting tokens besides one slice of
texts.  Each task ends with at most a few windows that are not full.

Defined cases: a null or empty text is its end token alone; repeated rows are
packed once each; an empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfcast.llm.texts import slices
from shelfcast.llm.tokens import word_tokenizer
from shelfcast.session import ship_package

WINDOW = 4096
#: Waiting remainders are packed whenever a task holds this many tokens of them.
HELD_TOKENS = 4_000_000
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def fullest(waiting: dict[int, list], lengths: list[int], room: int) -> list[int]:
    """The multiset of available lengths whose sum comes closest to ``room`` without exceeding it.

    ``waiting`` holds what is available of each length; ``lengths`` lists them
    in ascending order.  Bit ``s`` of a state tells whether a sum ``s`` can be
    reached with the lengths tried so far.  A length that is available n times
    enters as multiples 1, 2, 4, ... that add up to n.
    """
    within, states, steps = (1 << (room + 1)) - 1, [1], []
    for length in reversed(lengths[:bisect_right(lengths, room)]):
        left, some = min(len(waiting[length]), room // length), 1
        while left:
            some = min(some, left)
            states.append((states[-1] | states[-1] << length * some) & within)
            steps.append((length, some))
            left, some = left - some, some * 2
        if states[-1] >> room:
            break
    total, chosen = states[-1].bit_length() - 1, []
    for before, (length, some) in zip(reversed(states[:-1]), reversed(steps)):
        if not before >> total & 1:
            chosen += [length] * some
            total -= length * some
    return chosen


class Packer:
    """Packs the remainders of one task; a piece is any tuple, known by its length here."""

    def __init__(self, window: int = WINDOW):
        self.window = window
        self._waiting: dict[int, list[tuple]] = defaultdict(list)
        self._lengths: list[int] = []
        self.held = 0

    def add(self, length: int, piece: tuple) -> None:
        if not self._waiting[length]:
            insort(self._lengths, length)
        self._waiting[length].append(piece)
        self.held += length

    def _take(self, length: int) -> tuple:
        piece = self._waiting[length].pop()
        if not self._waiting[length]:
            self._lengths.remove(length)
            del self._waiting[length]
        self.held -= length
        return piece

    def windows(self, keep: int = 0) -> Iterator[list[tuple]]:
        """Pack until no more than ``keep`` tokens wait."""
        while self.held > keep:
            longest = self._lengths[-1]
            pieces = [self._take(longest)]
            room = self.window - longest
            pieces += [self._take(length) for length in fullest(self._waiting, self._lengths, room)]
            yield pieces


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Token pieces of ``docs`` (``doc_id``, ``text``) with their sequence and offset; see ``SCHEMA``.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit integers.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sequence = Packer(window), TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def placed(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for piece in pieces:
                rows.append((*piece, sequence, offset))
                offset += piece[2]
            sequence += 1

        def table() -> pa.RecordBatch:
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            columns = [pa.array(column, pa.binary() if name == "ids" else pa.int64())
                       for name, column in zip(names, zip(*rows))]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in slices(batches, "text"):
            ids, bounds = word_tokenizer(tokenizer).encode(batch["text"], end_id)
            for doc, first, last in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                for start in range(first, last, window):
                    length = min(window, last - start)
                    piece = (doc, start - first, length, ids[start:start + length].tobytes(), last - first)
                    placed([piece]) if length == window else packer.add(length, piece)
            if packer.held > HELD_TOKENS:
                for pieces in packer.windows(keep=HELD_TOKENS // 4):
                    placed(pieces)
            if rows:
                yield table()
        for pieces in packer.windows():
            placed(pieces)
        if rows:
            yield table()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
