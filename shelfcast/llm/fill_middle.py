"""Fill-in-the-middle training texts from a piece table, and the way back.

A document is a list of descriptors, each naming a stretch of an immutable
buffer: the text itself or one of the sentinels.  Cutting a document splits a
descriptor, an arrangement puts descriptors and sentinels in another order, and
the inverse order restores the document.  No text is copied before the result
is written, and digests read the stretches one after another.

A unit is a word with the white space before it; white space at the end of a
text is a unit of its own.  Two keyed draws cut a document between units into
prefix, middle and suffix, and two more decide its form: ``plain`` leaves it as
it is, ``psm`` gives prefix, suffix, middle, and ``spm`` suffix, prefix, middle.

Defined cases: a null text counts as an empty one and stays plain, like every
text that holds a sentinel already; repeated rows get equal results, as the
draws depend on ``doc_id`` alone; a null ``doc_id`` draws like an empty number;
text of any length is cut whole; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.texts import slices
from shelfcast.session import ship_package

PREFIX, SUFFIX, MIDDLE = SENTINELS = b"<P>", b"<S>", b"<M>"
#: The parts of each form in their order, by the sentinels that lead them.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"
SEED = 42
#: Share of documents that are rearranged, and share of ``spm`` among those, in percent.
MOVED_PERCENT, SPM_PERCENT = 50, 80

_IS_SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])

#: A stretch of a buffer: the buffer, where it begins and where it ends.
Piece = tuple[memoryview, int, int]


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and from byte ``at`` of the document on."""
    for i, (buffer, start, end) in enumerate(pieces):
        if at <= end - start:
            return [*pieces[:i], (buffer, start, start + at)], [(buffer, start + at, end), *pieces[i + 1:]]
        at -= end - start
    return pieces, []


def arrange(parts: dict[bytes, list[Piece]], form: str) -> list[Piece]:
    """The parts in the order of ``form``, each behind its sentinel."""
    return [piece for sentinel in FORMS[form] for piece in ((memoryview(sentinel), 0, len(sentinel)), *parts[sentinel])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The document that ``output`` was made from, as pieces of it."""
    rest = [(memoryview(output), 0, len(output))]
    if form == PLAIN:
        return rest
    parts, at, order = {}, 0, FORMS[form]
    for sentinel, following in zip(order, [*order[1:], None]):
        start = at + len(sentinel)
        at = output.index(following, start) if following else len(output)
        parts[sentinel] = (memoryview(output), start, at)
    return [parts[PREFIX], parts[MIDDLE], parts[SUFFIX]]


def digest(pieces: list[Piece]) -> str:
    """Hexadecimal SHA-256 of the pieces end to end."""
    total = hashlib.sha256()
    for buffer, start, end in pieces:
        total.update(buffer[start:end])
    return total.hexdigest()


def written_out(pieces: list[Piece]) -> bytes:
    return b"".join(buffer[start:end] for buffer, start, end in pieces)


def unit_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ends of all units, where each text's units begin among them, and where each text begins."""
    texts = texts.cast(pa.large_string())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    starts = starts - starts[0]
    space = _IS_SPACE[data]
    last = np.zeros(len(data), bool)
    last[starts[1:][np.diff(starts) > 0] - 1] = True
    ends = np.flatnonzero(last | (~space & np.append(space[1:], True))) + 1
    return ends, np.searchsorted(ends, starts, "right"), starts


def draws(doc_id: int | None, seed: int = SEED) -> tuple[int, int, int, int]:
    """Four numbers below 2 ** 32 that depend on the seed and the document's id alone."""
    return struct.unpack_from(">4I", hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest())


def transform(docs: DataFrame, seed: int = SEED, moved_percent: int = MOVED_PERCENT,
              spm_percent: int = SPM_PERCENT) -> DataFrame:
    """Each of ``docs`` (``doc_id``, ``text``) in its drawn form.

    Returns ``doc_id``, ``n`` units, ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain), the ``output`` text, its
    ``output_sha256``, and ``restored_sha256`` of the text that the output
    leads back to.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch["text"].fill_null("")
            ends, units, starts = unit_ends(texts)
            rows = []
            for i, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), texts.cast(pa.large_binary()).to_pylist())):
                count = int(units[i + 1] - units[i])
                one, other, moved, order = draws(doc_id, seed)
                pieces, form, sizes = [(memoryview(text), 0, len(text))], PLAIN, (None, None)
                if text and moved % 100 < moved_percent and not any(sentinel in text for sentinel in SENTINELS):
                    form = "spm" if order % 100 < spm_percent else "psm"
                    first, second = (int(ends[units[i] + at - 1] - starts[i]) if at else 0
                                     for at in sorted((one % (count + 1), other % (count + 1))))
                    before, suffix = cut(pieces, second)
                    prefix, middle = cut(before, first)
                    sizes = len(text[:first].decode()), len(text[first:second].decode())
                    pieces = arrange({PREFIX: prefix, MIDDLE: middle, SUFFIX: suffix}, form)
                output = text if form == PLAIN else written_out(pieces)
                rows.append((count, form, *sizes, output, digest(pieces), digest(restore(output, form))))
            n, forms, prefixes, middles, outputs, made, restored = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(forms), pa.array(prefixes, pa.int64()),
                 pa.array(middles, pa.int64()), pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(made), pa.array(restored)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", "restored_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, "
             "output_sha256 string, restored_sha256 string")
