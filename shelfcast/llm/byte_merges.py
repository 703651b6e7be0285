"""Byte-level BPE encoding in padded matrices, and decoding.

A text falls into runs of white space with the word behind them.  No match of
the split pattern reaches across the end of such a run, so a worker encodes
each distinct run once and remembers its ids.  New runs are split by the
pattern, and the matches are merged together: those of similar length form a
padded matrix with a row for each, and in every round each row merges its
leftmost pair of least rank.  Pairs are looked up in a hash table of NumPy
arrays.  Rows move up to close the gap, and rows without a pair to merge leave
the matrix.

A match of more than ``WIDEST`` bytes is merged alone, all its places of the
least pair in one round.  That gives the same ids as one place after another
unless the new piece could join a neighbour earlier than its own rank; such
pieces are known from the vocabulary and merged one by one.

Defined cases: a null text is encoded as an empty one, which has no ids;
repeated rows get equal ids; text of any length is encoded whole; strings of
special tokens are ordinary text; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shelfcast.llm.texts import slices
from shelfcast.session import ship_package

#: The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The white space of Unicode, as the pattern has it.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and the word behind it.
RUN = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: Bytes of the longest match that goes into a matrix.
WIDEST = 512
#: Cells of a matrix.
CELLS = 1 << 20
#: Runs that a worker process remembers, and the longest one that it does.
REMEMBERED, LONGEST = 1_000_000, 64
#: Bytes of text whose new runs are merged together.
TOGETHER = 2 << 20
#: Stands for a pair that no merge joins; higher than all ranks.
NONE = np.iinfo(np.int32).max


class PairTable:
    """The id that a pair of ids merges into, in an open hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = len(left).bit_length() + 1
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        self._keys, self._merged = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NONE, np.int32)
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        while len(keys):
            free = self._keys[slots] < 0
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._merged[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], slots[~placed] + 1 & self._last

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids of pairs, ``NONE`` where nothing joins them; negative ids stand for padding."""
        keys = (left.astype(np.int64) << 32 | right).reshape(-1)
        slots = self._slots(keys)
        held = self._keys[slots]
        found = np.where(held == keys, self._merged[slots], NONE)
        open_ = np.flatnonzero((held != keys) & (held >= 0))
        while len(open_):
            slots[open_] = slots[open_] + 1 & self._last
            held = self._keys[slots[open_]]
            same = held == keys[open_]
            found[open_[same]] = self._merged[slots[open_[same]]]
            open_ = open_[~same & (held >= 0)]
        found[keys < 0] = NONE
        return found.reshape(left.shape)


class ByteMerges:
    """Encodes and decodes with a file of ranked byte strings, whose ids are the ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._pieces = {rank: piece for piece, rank in ranks.items()}
        self._whole = {piece: rank.to_bytes(4, "little") for piece, rank in ranks.items()}
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        pairs = np.array([(ranks[piece[:cut]], ranks[piece[cut:]], rank) for piece, rank in ranks.items()
                          for cut in range(1, len(piece)) if piece[:cut] in ranks and piece[cut:] in ranks], np.int32)
        self._table = PairTable(*pairs.T)
        #: Ids that join a neighbour at a lower rank than their own.
        self._early = np.zeros(max(self._pieces) + 1, bool)
        for side in pairs.T[:2]:
            self._early[side[pairs[:, 2] < side]] = True
        self._split = regex.compile(PATTERN).findall
        self._known: dict[str, bytes] = {}

    def _merge_rows(self, rows: list[bytes]) -> list[bytes]:
        """Ids of matches of similar length, merged side by side."""
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        inside = np.arange(sizes.max() + 1) < sizes[:, None]
        ids = np.full(inside.shape, -1, np.int32)
        ids[inside] = self._byte_ids[np.frombuffer(b"".join(rows), np.uint8)]
        ranks = self._table.find(ids[:, :-1], ids[:, 1:])
        merged, live = [b""] * len(rows), np.arange(len(rows))
        while True:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(live)), at]
            going = best < NONE
            for row, left in zip(live[~going].tolist(), ids[~going]):
                merged[row] = left[left >= 0].tobytes()
            if not going.any():
                return merged
            live, ids, ranks, at, best = live[going], ids[going], ranks[going], at[going], best[going]
            every, behind = np.arange(len(live)), np.arange(ids.shape[1] - 1) > at[:, None]
            ids[every, at] = best
            # Every row has lost one id, so the matrix loses a column.
            ids = np.where(behind, ids[:, 1:], ids[:, :-1])
            ranks = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[every, at] = self._table.find(ids[every, at], ids[every, at + 1])
            every, before = every[at > 0], at[at > 0] - 1
            ranks[every, before] = self._table.find(ids[every, before], ids[every, before + 1])

    def _merge_alone(self, match: bytes) -> bytes:
        """Ids of a long match, merged at all places of its least pair in each round."""
        ids = np.append(self._byte_ids[np.frombuffer(match, np.uint8)], np.int32(-1))
        ranks = self._table.find(ids[:-1], ids[1:])
        while (best := ranks.min()) < NONE:
            at = np.flatnonzero(ranks == best)
            if self._early[best]:
                at = at[:1]
            else:
                # Of places in a row, that share an id with the next, every other one merges.
                first = np.diff(at, prepend=-2) > 1
                at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))) % 2 == 0]
            ids[at] = best
            ids, ranks = np.delete(ids, at + 1), np.delete(ranks, at)
            at = at - np.arange(len(at))
            near = np.unique(np.concatenate([at, at[at > 0] - 1]))
            ranks[near] = self._table.find(ids[near], ids[near + 1])
        return ids[:-1].tobytes()

    def merge(self, matches: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct matches of the split pattern."""
        found = {match: self._whole[match] for match in matches if match in self._whole}
        rest = sorted((match for match in matches if match not in found), key=len)
        while rest and len(rest[-1]) > WIDEST:
            match = rest.pop()
            found[match] = self._merge_alone(match)
        start = 0
        while start < len(rest):
            # Rows of a matrix differ in length by a quarter at most, so that little of it is padding.
            widest = len(rest[start]) * 5 // 4
            end = start + 1
            while end < len(rest) and len(rest[end]) <= widest and (end - start) * widest < CELLS:
                end += 1
            found.update(zip(rest[start:end], self._merge_rows(rest[start:end])))
            start = end
        return found

    def _learn(self, runs: Iterable[str]) -> dict[str, bytes]:
        split = {run: [match.encode() for match in self._split(run)] for run in runs}
        ids = self.merge(list(set(chain.from_iterable(split.values()))))
        return {run: b"".join(map(ids.__getitem__, matches)) for run, matches in split.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        runs = [RUN.findall(text) for text in texts]
        distinct = set(chain.from_iterable(runs))
        if len(self._known) + len(distinct) > REMEMBERED:
            self._known = {}
        known = self._known
        new = self._learn(distinct.difference(known))
        known.update((run, ids) for run, ids in new.items() if len(run) <= LONGEST)
        long = {run: ids for run, ids in new.items() if len(run) > LONGEST}
        find = (lambda run: known.get(run) or long[run]) if long else known.__getitem__
        return [b"".join(map(find, own)) for own in runs]

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes of the text that ``ids`` came from."""
        return b"".join(map(self._pieces.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def byte_merges(path: str) -> ByteMerges:
    """The encoder of a vocabulary file, loaded once in each worker process."""
    return ByteMerges(path)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and their ``decoded`` bytes for each of ``docs`` (``doc_id``, ``text``)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_merges(path)
        for batch in slices(batches, "text", TOGETHER):
            ids = encoder.encode([text or "" for text in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")
