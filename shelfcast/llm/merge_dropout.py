"""SentencePiece encoding with seeded merge-dropout, and decoding.

Byte-pair merging joins the neighbouring pieces that make the best-ranked
piece, best first.  Here each candidate merge is skipped with probability
``dropout`` when its turn comes.  Numbers drawn with a keyed hash of the seed
and the text decide: each says how many candidates are merged before the next
one is skipped, and every word starts with one of its own.  So every occurrence
of a word has skips of its own.  The same text and seed always give the same
pieces; another seed gives another segmentation, and all of them decode to the
text.

White space begins a piece and never lies inside one behind other characters,
so a text falls into chunks that are merged one after another: the spaces
before a word and the word.  The pieces of a chunk follow from the turns at
which a merge is skipped, so a worker remembers them by chunk and turns.

Defined cases: a null text is encoded as an empty one, which has no pieces;
repeated rows get equal pieces; a character without a piece is encoded as its
bytes; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from shelfcast.llm.texts import slices, take_ragged
from shelfcast.session import ship_package

SPACE = "▁"
CHUNK = re.compile(" *[^ ]+| +")
#: The same, with letters cut off from a full stop or comma behind them.
CHUNK_OF_LETTERS = re.compile(r" *[^\W\d_]++(?=[.,])| *[^ ]+| +")
DROPOUT = 0.1
#: Up to this many characters a chunk is merged by searching its list of candidates, and remembered.
SHORT = 48
#: Segmentations that a worker process remembers.
REMEMBERED = 1_000_000
#: How a text's own character of the white-space mark is held until it is written as bytes.
LITERAL = "\0" + SPACE


def _characters(chunk: str) -> list[str]:
    if SPACE in chunk:
        return [SPACE if char == " " else LITERAL if char == SPACE else char for char in chunk]
    return [*chunk.replace(" ", SPACE)]


class MergeDropout:
    """Encodes and decodes with the pieces of a SentencePiece model of the merge type."""

    def __init__(self, path: str, seed: int = 0, dropout: float = DROPOUT):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self._seed, self._dropout = seed, dropout
        size = self.model.vocab_size()
        plain = [i for i in range(size) if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i))]
        ids = {self.model.id_to_piece(i): i for i in plain}
        bytes_of = {i: int(self.model.id_to_piece(i)[3:5], 16) for i in range(size) if self.model.is_byte(i)}
        self._rank = {piece: -self.model.get_score(i) for piece, i in ids.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("the model has pieces with white space behind other characters")
        joined = any(re.search(r"[^\W\d_][.,]", piece) for piece in ids)
        self._chunks = (CHUNK if joined else CHUNK_OF_LETTERS).findall
        written = {i: piece.replace(SPACE, " ").encode() for piece, i in ids.items()}
        written |= {i: bytes([byte]) for i, byte in bytes_of.items()}
        self._sizes = np.array([len(written.get(i, b"")) for i in range(size)])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._written = np.frombuffer(b"".join(written.get(i, b"") for i in range(size)), np.uint8)
        self._codes = {piece: i.to_bytes(4, "little") for piece, i in ids.items()}
        self._bytes = {byte: i.to_bytes(4, "little") for i, byte in bytes_of.items()}
        self._known: dict[str | tuple, tuple[bytes, int]] = {}

    def gaps(self, text: str, chunks: int) -> tuple[list[float], Iterator[float]]:
        """Numbers of candidates that are merged before a skipped one: the first of each chunk, and those to follow."""
        if self._dropout <= 0:
            return [math.inf] * chunks, repeat(math.inf)
        drawn = np.random.Generator(np.random.Philox(key=xxhash.xxh3_64_intdigest(text, self._seed)))
        more = lambda size: (drawn.geometric(self._dropout, size) - 1).tolist()
        ready = more(chunks + chunks // 2 + 8)
        return ready[:chunks], chain(ready[chunks:], (gap for _ in repeat(None) for gap in more(256)))

    def _search(self, parts: list[str], skips: list[float], gaps: Iterator[float]) -> int:
        """Merge a short list of parts in place: the agenda is a plain list, searched for its best entry.

        ``skips`` are the turns at which a merge is skipped, as far as they are
        drawn, the next one last.  More are added when that one has come.
        Returns the number of turns.
        """
        rank, never, turn = self._rank.get, math.inf, 0
        agenda = [rank(left + right, never) for left, right in zip(parts, parts[1:])]
        while agenda and (best := min(agenda)) < never:
            at = agenda.index(best)
            if turn in skips:
                if turn == skips[-1]:
                    skips.append(turn + 1 + next(gaps))
                agenda[at] = never
            else:
                parts[at] = pair = parts[at] + parts.pop(at + 1)
                del agenda[at]
                if at < len(agenda):
                    agenda[at] = rank(pair + parts[at + 1], never)
                if at:
                    agenda[at - 1] = rank(parts[at - 1] + pair, never)
            turn += 1
        return turn

    def _agenda(self, parts: list[str], left: float, gaps: Iterator[float]) -> list[str]:
        """Merge a list of any length: the agenda is a heap, and parts know their neighbours.

        ``left`` candidates are merged before the first skip.
        """
        rank = self._rank
        after, before = [*range(1, len(parts)), -1], list(range(-1, len(parts) - 1))
        agenda = [(rank[pair], at, pair) for at, pair in enumerate(map("".join, zip(parts, parts[1:]))) if pair in rank]
        heapq.heapify(agenda)
        while agenda:
            _, first, pair = heapq.heappop(agenda)
            second = after[first]
            if second < 0 or not parts[first] or parts[first] + parts[second] != pair:
                continue
            if not left:
                left = next(gaps)
                continue
            left -= 1
            parts[first], parts[second] = pair, ""
            after[first] = following = after[second]
            if following >= 0:
                before[following] = first
            for one, other in ((before[first], first), (first, following)):
                if min(one, other) >= 0 and (joined := parts[one] + parts[other]) in rank:
                    heapq.heappush(agenda, (rank[joined], one, joined))
        return [part for part in parts if part]

    def _coded(self, parts: list[str]) -> bytes:
        try:
            return b"".join(map(self._codes.__getitem__, parts))
        except KeyError:
            return b"".join(self._codes.get(part) or b"".join(
                self._bytes[byte] for byte in (SPACE if part == LITERAL else part).encode()) for part in parts)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        known, coded, chunks = self._known.get, [], self._chunks(" " + text)
        firsts, gaps = self.gaps(text, len(chunks))
        for chunk, first in zip(chunks, firsts):
            found = known(chunk)
            if found and first >= found[1]:
                coded.append(found[0])
            elif len(chunk) > SHORT:
                coded.append(self._coded(self._agenda(_characters(chunk), first, gaps)))
            else:
                skips = [first]
                while found and skips[-1] < found[1]:
                    found = known((chunk, *skips))
                    skips.append(skips[-1] + 1 + next(gaps))
                if not found:
                    parts = _characters(chunk)
                    turns = self._search(parts, skips, gaps)
                    found = self._coded(parts), turns
                    if len(self._known) >= REMEMBERED:
                        self._known.clear()
                    self._known[(chunk, *skips[:-1]) if len(skips) > 1 else chunk] = found
                coded.append(found[0])
        return b"".join(coded)

    def decode(self, ids: bytes) -> str:
        """The text that ``ids`` came from."""
        codes = np.frombuffer(ids, "<u4")
        return take_ragged(self._written, self._starts, self._sizes, codes)[0].tobytes()[1:].decode()


@lru_cache(maxsize=2)
def merge_dropout(path: str, seed: int, dropout: float) -> MergeDropout:
    """The encoder for a model and seed, loaded once in each worker process."""
    return MergeDropout(path, seed, dropout)


def encode_texts(docs: DataFrame, model: str, seed: int = 0, dropout: float = DROPOUT) -> DataFrame:
    """``doc_id``, ``ids`` and the ``decoded`` text for each of ``docs`` (``doc_id``, ``text``)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = merge_dropout(model, seed, dropout)
        for batch in slices(batches, "text"):
            ids = [encoder.encode(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")
