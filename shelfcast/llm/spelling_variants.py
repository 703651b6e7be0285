"""Spelling variants of words, found with an index of grams of variable length.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  The gram dictionary holds the frequent grams of the
vocabulary, so a gram is read from a word until it is no longer frequent: rare
letter sequences give short grams, common ones long grams, and the lists of
words with the same gram stay short.  Every word is decomposed from its
beginning, gram behind gram, and once more from its end.  No gram is longer
than half a word.

An edit leaves alone the grams that end before it, counted from the beginning,
and those that begin behind it, counted from the end.  The largest number that
one edit can touch is the word's bound: near words share all their grams but
so many, hence the rarest grams of both, one more than the bound, hold a
common one.  Only their lists are joined, and the pairs are then checked.

Defined cases: a null text has no words; rows with equal ids and texts count
each; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.staging import written
from shelfcast.llm.texts import slices
from shelfcast.session import ship_package

#: A word counts from this many characters and this many occurrences on.
MIN_CHARS, MIN_COUNT = 6, 5
#: A near word is a word's form if it is at least this many times as frequent.
RATIO = 5
#: One of so many words loses a letter, where misspellings are put into the count.
NOISE = 199
#: Characters of the shortest and the longest gram in the dictionary.
SHORTEST, LONGEST = 2, 8
#: A longer word has longer grams, so that it is cut into no more than this many.
PARTS = 16
#: A gram is frequent from this many places on, or from this share of all words if that is more.
#: The share bounds the dictionary to LONGEST * (word length) / SHARE grams whatever the vocabulary.
FREQUENT, SHARE = 50, 1 / 4000
#: Distinct words that a task counts before it passes them on.
HELD = 500_000

#: Letters of Latin-1, with A-Z in lower case; all else is a space.
_LETTERS = bytes(byte if chr(byte).isascii() and chr(byte).islower() or byte >= 0xC0 else byte + 32 if 65 <= byte <= 90 else 32
                 for byte in range(256))


def words_of(text: str) -> list[bytes]:
    """The runs of letters of A-Z and of U+00C0 to U+00FF, in Latin-1 with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def misspelt(doc_id: int | None, words: list[bytes], noise: int = NOISE) -> Iterator[tuple[bytes, bytes]]:
    """The distinct ``words`` of a document that lose a letter, and what is left of them.

    A checksum of the document's id and the word decides, and picks the letter.
    """
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word in set(words):
        drawn = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if drawn % noise == 0:
            at = drawn % len(word)
            yield word, word[:at] + word[at + 1:]


def count_words(docs: DataFrame, noise: int | None = NOISE) -> DataFrame:
    """Every distinct ``word`` of ``docs`` (``doc_id``, ``text``) and its ``n`` occurrences.

    With ``noise``, about one in so many words is counted as misspelt.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            found = [(word.decode("latin-1"), n) for word, n in counts.items() if n and word]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([word for word, _ in found], pa.string()),
                                               pa.array([n for _, n in found], pa.int64())], ["word", "n"])

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = words_of(text or "")
                counts.update(words)
                for word, left in misspelt(doc_id, words, noise) if noise else ():
                    times = words.count(word)
                    counts[word] -= times
                    counts[left] += times
            if len(counts) > HELD:
                yield counted()
        yield counted()

    return docs.select("doc_id", "text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The gram dictionary: frequent grams of ``words`` and the number of places where they stand."""
    least = max(FREQUENT, int(words.count() * SHARE))
    size = F.length("word")
    grams = F.flatten(F.transform(F.sequence(F.lit(SHORTEST), F.lit(LONGEST)), lambda length: F.when(
        length <= size, F.transform(F.sequence(F.lit(1), size - length + 1), lambda at: F.substr("word", at, length)))
        .otherwise(F.array().cast("array<string>"))))
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().filter(F.col("count") >= least)
    return {row["gram"]: row["count"] for row in counted.collect()}


def decompose(word: str, frequent: dict[str, int], size: int) -> list[tuple[int, int, str]]:
    """The variable grams of ``word`` from its beginning: where each begins and ends, and its characters.

    They are of use to compare it with words of ``size`` or one more characters.
    """
    grams, start, longest = [], 0, size // 2
    while start < len(word):
        end = start + min(max(SHORTEST, size // PARTS), longest)
        while end - start < longest and word[start:end] in frequent:
            end += 1
        if end > len(word):
            break
        grams.append((start, end, word[start:end]))
        start = end
    return grams


def most_touched(size: int, forward: list[tuple[int, int, str]], backward: list[tuple[int, int, str]]) -> int:
    """The largest number of grams that one edit can touch in a word of ``size`` characters.

    ``backward`` counts from the word's end.  An edit touches the forward grams
    that end behind it and the backward grams that begin before it.  Replacing
    a character touches all that an insertion before it does.
    """
    ends = [end for _, end, _ in forward]
    begins = sorted(size - end for _, end, _ in backward)
    return max(len(ends) - bisect_right(ends, at) + bisect_right(begins, at) for at in {0, *begins})


def listed_grams(word: str, size: int, frequent: dict[str, int], backwards: dict[str, int]) -> list[str]:
    """The grams under which ``word`` is listed, to be compared with words of ``size`` or one more characters."""
    forward = decompose(word, frequent, size)
    backward = decompose(word[::-1], backwards, size)
    grams = [(frequent.get(gram, 0), f"{size}<{start}{gram}") for start, _, gram in forward]
    grams += [(backwards.get(gram, 0), f"{size}>{start}{gram}") for start, _, gram in backward]
    return [key for _, key in sorted(grams)[:most_touched(len(word), forward, backward) + 1]]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct ``words`` that one edit turns into each other, each both ways.

    A word has two characters at least.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = frequent.value
        backwards = {gram[::-1]: count for gram, count in grams.items()}
        for batch in batches:
            rows = [(key, word, size == len(word)) for word in batch["word"].to_pylist() for size in (len(word), len(word) - 1)
                    if size > 1 for key in listed_grams(word, size, grams, backwards)]
            keys, listed, short = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(listed, pa.string()), pa.array(short, pa.bool_())],
                                             ["gram", "word", "short"])

    # A written table on both sides of the join lets Spark split a long list over tasks.
    lists = written(words.select("word").mapInArrow(run, "gram string, word string, short boolean"), "gram-lists")
    one, other = lists.filter("short").select("gram", F.col("word").alias("a")), lists.select("gram", F.col("word").alias("b"), "short")
    pairs = one.join(other, "gram").filter((~F.col("short") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    pairs = pairs.select("a", "b").distinct()
    return pairs.union(pairs.select("b", "a"))


def roots(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` leads to, as ``root``, following ``form`` from word to word.

    A form is several times as frequent as its word, so no chain comes back to
    a word.  Each round doubles the steps taken.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        further = reached.join(onward, "root", "left")
        reached = written(further.select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")), "roots")
        if reached.filter("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def group_variants(docs: DataFrame, noise: int | None = NOISE) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each frequent word of ``docs``.

    ``form`` is the most frequent near word if it is ``RATIO`` times as frequent,
    and ``root`` the end of the chain of forms, the word itself if it has none.
    """
    words = written(count_words(docs, noise).filter((F.length("word") >= MIN_CHARS) & (F.col("n") >= MIN_COUNT)), "words")
    near = near_words(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
    best = near.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "b")).alias("best"))
    better = -F.col("best.less") >= RATIO * F.col("n")
    found = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("best.b")).alias("form"),
        F.when(better, -F.col("best.less")).alias("form_n")), "forms")
    return found.join(roots(found.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
