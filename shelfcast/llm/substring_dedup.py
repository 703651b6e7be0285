"""Removal of passages that an earlier document already holds, by a join of word windows.

Every window of ``WINDOW`` words is looked up by its hash among those of all
documents with a smaller id.  Windows found there that overlap or adjoin make
up one removed stretch, so a passage put together from several sources is still
found whole.  Windows are compared by 64-bit hashes, not word by word.

To keep the index small, windows meet in two steps.  Equal windows choose the
same anchor, the short run of words with the smallest hash in them, so first
only anchors are counted, about a fifth of the positions.  Only windows whose
anchor occurs in several documents are then looked up by their own hash.

Defined cases: a null or empty text has no words; a document without an id is
neither reference nor changed; of documents with equal ids none is a reference
for the others; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.staging import written
from shelfcast.llm.texts import slices, window_hashes, window_starts, word_hashes, words
from shelfcast.session import ship_package

WINDOW = 13
ANCHOR = 6


def _over(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(hashes: np.ndarray, bounds: np.ndarray, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and whether the window lies within one text."""
    inside = window_starts(bounds, window)
    if not len(inside):
        return np.zeros(0, np.uint64), inside
    return _over(window_hashes(hashes, anchor), window - anchor + 1, np.minimum), inside


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        codes, bounds, dictionary = words(batch["text"])
        chosen, inside = anchors(word_hashes(dictionary)[codes], bounds)
        doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds))[:len(chosen)]
        first = inside & np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]])[:len(chosen)]
        at = np.flatnonzero(first)
        keys = batch.select(["doc_id", "text_key"]).take(pa.array(doc[at]))
        yield pa.RecordBatch.from_arrays([pa.array(chosen[at].view(np.int64)), *keys.columns], ["anchor", "doc_id", "text_key"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        codes, bounds, dictionary = words(batch["text"])
        hashes = word_hashes(dictionary)[codes]
        chosen, inside = anchors(hashes, bounds)
        whole = window_hashes(hashes, WINDOW)
        shared = batch["anchors"]
        flat, ends = shared.flatten().to_numpy().view(np.uint64), np.cumsum(shared.value_lengths().to_numpy())
        at = []
        for i, end in enumerate(ends):
            start, stop = int(bounds[i]), max(int(bounds[i + 1]) - WINDOW + 1, int(bounds[i]))
            at.append(start + np.flatnonzero(np.isin(chosen[start:stop], flat[(ends[i - 1] if i else 0):end])))
        found = np.concatenate(at) if at else np.zeros(0, np.int64)
        doc = np.searchsorted(bounds, found, side="right") - 1
        keys = batch.select(["doc_id", "text_key"]).take(pa.array(doc))
        yield pa.RecordBatch.from_arrays(
            [pa.array(whole[found].view(np.int64)), *keys.columns, pa.array((found - bounds[doc]).astype(np.int32))],
            ["window", "doc_id", "text_key", "start"])


def factors(starts: np.ndarray, window: int = WINDOW) -> list[tuple[int, int]]:
    """Word spans covered by the windows at ``starts``, overlapping and adjoining ones joined."""
    starts = np.sort(starts)
    cuts = np.flatnonzero(np.diff(starts) > window) + 1
    return [(int(run[0]), int(run[-1]) + window) for run in np.split(starts, cuts) if len(run)]


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = []
        for text, starts in zip(batch["text"], batch["starts"]):
            listed = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
            spans = factors(starts.values.to_numpy()) if starts.is_valid else []
            kept, at = [], 0
            for start, end in spans:
                kept += listed[at:start]
                at = end
            kept += listed[at:]
            rows.append((len(listed), len(listed) - len(kept), b" ".join(kept), [{"start": s, "end": e} for s, e in spans]))
        counts, removed, texts, spans = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
            ["doc_id", "n_words", "n_removed", "kept_text", "spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each of ``docs`` (``doc_id``, ``text``) without the passages that earlier documents hold.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (words joined
    by single spaces) and ``spans``, the removed stretches in words.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    known = docs.filter("doc_id is not null and text is not null")
    chosen = written(known.mapInArrow(_anchor_rows, "anchor long, doc_id long, text_key long"), "anchors")
    # Written tables on both sides of a join let Spark split the rows of a frequent key over tasks.
    shared = written(chosen.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                     .filter("first < last").select("anchor"), "shared-anchors")
    to_parse = (chosen.join(shared, "anchor").groupBy("doc_id", "text_key")
                .agg(F.collect_set("anchor").alias("anchors")))
    windows = written(known.join(to_parse, ["doc_id", "text_key"])
                      .select("doc_id", "text_key", "text", "anchors")
                      .mapInArrow(_window_rows, "window long, doc_id long, text_key long, start int"), "windows")
    indexed = written(windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                      .filter("first < last").select("window", "first"), "shared-windows")
    found = (windows.join(indexed, "window").filter("first < doc_id")
             .groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("starts")))
    return docs.join(written(found, "starts"), ["doc_id", "text_key"], "left").select("doc_id", "text", "starts").mapInArrow(
        _cut_rows, "doc_id long, n_words long, n_removed long, kept_text string, spans array<struct<start: int, end: int>>")
