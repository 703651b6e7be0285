"""Credentials in texts: fixed patterns, and formats learned from what the patterns find.

The patterns find assignments, access keys and long hexadecimal strings.  What
they find in the corpus labels examples of credentials.  Examples of ordinary
text are only runs that are surely text: plain words and numbers, and what
stands in many texts.  Other runs may be credentials that no pattern knows, so
nothing is learned from them.  A probabilistic automaton is
inferred from each (see ``automata``), and every run that no pattern has found
is scored by how much shorter the credentials' automaton describes it than the
other.  Runs above the threshold are added under the kind ``format``.

The automata are fitted on at most ``EXAMPLES`` examples of either sort, the
ones with the smallest hashes in the whole corpus.  Scanning covers every text.

Defined cases: a null text is scanned as an empty one; repeated rows get equal
results; a format of lower-case letters only is taken for words; with fewer than ``LEAST_EXAMPLES`` examples nothing is added to what
the patterns find; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.automata import Automaton
from shelfcast.llm.staging import written
from shelfcast.llm.texts import slices
from shelfcast.session import ship_package

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: One of these, in lower case, is part of every name that ASSIGN looks for.
NAME_PARTS = (b"passw", b"secret", b"token", b"api")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 8, 16, 32
FORMAT = "format"
#: In the order in which spans of one start are listed.
PATTERNS = ("assign", "access", "hex")
KINDS = (*PATTERNS, FORMAT)
#: Runs that are scored by format.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
#: Runs that are surely text: words and numbers, joined by punctuation.
PLAIN = re.compile(r"[+/_.=-]*(?:(?:[A-Z]?[a-z]+[0-9]?|[0-9]+)(?:[+/_.=-]+|\Z))+")
#: Any other run is text as well if it stands in so many texts.
MANY_TEXTS = 10
EXAMPLES = 2000
LEAST_EXAMPLES = 50
#: Longer examples are left out of the fit, not out of the scan.
LONGEST_EXAMPLE = 128
#: Bits a character by which a credential's description must be shorter, at least.
MARGIN = 0.5
REPLACEMENT = "[secret]"
SPANS = "array<struct<kind: string, start: int, end: int, secret: int>>"


def base_spans(text: str) -> list[tuple[str, int, int, int]]:
    """Spans that the patterns find: kind, start, end, and where the secret itself begins."""
    spans, lowered = [], text.encode().lower()
    if any(part in lowered for part in NAME_PARTS):
        spans += [("assign", found.start(), found.end(), found.start(2)) for found in ASSIGN.finditer(text)
                  if found.end() - found.start(2) >= LEAST_ASSIGNED]
    spans += [("access", found.start(), found.end(), found.start()) for found in ACCESS.finditer(text)
              if found.end() - found.start() >= LEAST_ACCESS]
    # A long hexadecimal string always lies in a long run, and those are rare.
    spans += [("hex", found.start(), found.end(), found.start()) for run in RUN.finditer(text)
              if run.end() - run.start() >= LEAST_HEX for found in HEX.finditer(text, run.start(), run.end())]
    return spans


def other_runs(text: str, spans: list[tuple[str, int, int, int]]) -> Iterator[re.Match]:
    """Long runs of credential characters that touch none of ``spans``."""
    spans = sorted(spans, key=lambda span: span[1])
    at = reached = 0
    for run in RUN.finditer(text):
        while at < len(spans) and spans[at][1] < run.end():
            reached = max(reached, spans[at][2])
            at += 1
        if reached <= run.start():
            yield run


class Formats:
    """Scores a run by two automata, each inferred from every other example; the examples held out set the threshold.

    It lies halfway between the scores of text and of credentials.  Where these
    overlap, it is met by no more than 1 in 1,000 runs of text.
    """

    def __init__(self, credentials: list[str], ordinary: list[str]):
        self._credential = Automaton(credentials[::2])
        self._ordinary = Automaton(ordinary[::2])
        text = sorted(map(self.score, ordinary[1::2]), reverse=True)
        secret = sorted(map(self.score, credentials[1::2]))
        highest, lowest = text[len(text) // 1000], secret[len(secret) // 100]
        self.threshold = max(MARGIN, highest, (highest + lowest) / 2)

    def score(self, run: str) -> float:
        """Bits a character by which the credentials' automaton describes ``run`` shorter."""
        return (self._ordinary.bits(run) - self._credential.bits(run)) / len(run)

    def matches(self, run: str) -> bool:
        return self.score(run) > self.threshold


def examples(docs: DataFrame, most: int = EXAMPLES) -> tuple[list[str], list[str]]:
    """At most ``most`` credentials that the patterns find in ``docs``, and as many runs that are surely text."""
    import xxhash

    def first_of(values: set[str]) -> list[str]:
        return sorted(values, key=lambda value: (xxhash.xxh3_64_intdigest(value) >> 1, value))[:most]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            credentials, plain, others = set(), set(), Counter()
            for text in batch["text"].to_pylist():
                spans = base_spans(text or "")
                credentials.update(text[secret:end] for _, _, end, secret in spans if end - secret <= LONGEST_EXAMPLE)
                runs = {run[0] for run in other_runs(text or "", spans) if len(run[0]) <= LONGEST_EXAMPLE}
                words = set(filter(PLAIN.fullmatch, runs))
                plain |= words
                others.update(runs - words)
            rows = [*((True, value, MANY_TEXTS) for value in first_of(credentials)),
                    *((False, value, MANY_TEXTS) for value in first_of(plain)),
                    *((False, value, count) for value, count in others.items())]
            labels, values, counts = zip(*rows) if rows else ((), (), ())
            orders = [xxhash.xxh3_64_intdigest(value) >> 1 for value in values]
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels, pa.bool_()), pa.array(orders, pa.int64()), pa.array(values, pa.string()), pa.array(counts, pa.int64())],
                ["credential", "order", "value", "texts"])

    rows = docs.select("text").mapInArrow(run, "credential boolean, order long, value string, texts long")
    rows = (rows.groupBy("order", "value").agg(F.bool_or("credential").alias("credential"), F.sum("texts").alias("texts"))
            .filter(F.col("texts") >= MANY_TEXTS).persist())
    try:
        # Written first, so that the driver receives these rows only and not as many from every task.
        first = lambda label: [row.value for row in sorted(written(rows.filter(F.col("credential") == label).select(
            "order", "value").orderBy("order", "value").limit(most), "examples").collect())]
        return first(True), first(False)
    finally:
        rows.unpersist()


def redact(text: str, spans: list[tuple[str, int, int, int]]) -> str:
    """``text`` with every secret replaced; the name in front of an assigned one stays."""
    parts, at = [], 0
    for start, end in sorted((secret, end) for _, _, end, secret in spans):
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """The input as struct ``row`` with ``spans`` and the ``redacted`` text.

    Spans are in code points, ``end`` exclusive, by start and then by kind.
    """
    spark = docs.sparkSession
    ship_package(spark)
    credentials, ordinary = examples(docs.select(F.col(f"`{text}`").alias("text")))
    formats = (Formats(credentials, ordinary)
               if min(len(credentials), len(ordinary)) >= LEAST_EXAMPLES else None)
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = KINDS.index
        for batch in slices(batches, "text"):
            found, texts = [], []
            for body in batch["text"].to_pylist():
                spans = base_spans(body or "")
                if formats:
                    spans += [(FORMAT, run.start(), run.end(), run.start())
                              for run in other_runs(body or "", spans) if formats.matches(run[0])]
                spans.sort(key=lambda span: (span[1], order(span[0])))
                found.append([dict(zip(("kind", "start", "end", "secret"), span)) for span in spans])
                texts.append(redact(body, spans) if spans else body)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("secret", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, kind), pa.array(texts, pa.string())],
                                             ["row", "spans", "redacted"])

    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(f"spans {SPANS}, redacted string")])
    return rows.mapInArrow(run, schema)
