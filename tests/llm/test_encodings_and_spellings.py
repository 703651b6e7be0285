"""Byte-level pieces, fill-in-the-middle texts and spelling variants against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from shelfcast.llm import byte_merges, fill_middle, queries, spelling_variants
from shelfcast.llm.tokens import vocabulary_path

SCHEMA = "doc_id long, text string, n string, ids string, word string"
SPACE = r"[\x20\x09-\x0D]"


def _texts() -> list[str | None]:
    pick = random.Random(1)
    odd = ["".join(pick.choices(" \n\t'stlvea.,19é中😀\x1c\x85 ×ÀZ<", k=pick.randint(1, 60))) for _ in range(300)]
    long = " ".join("".join(pick.choices("aeinorst", k=pick.randint(2, 9))) for _ in range(30_000))
    return [None, "", "   ", "one", " a  b \n", "has <S> inside", "x" * 5000, "ab" * 400 + " ", long, *odd, "one two", "one two"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", None, "clash") for i, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[4], (None, "without an id", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_pieces_equal_the_librarys(docs, empty):
    path = vocabulary_path("byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_merges.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter((row.doc_id, np.array(library.encode_ordinary(row.text or ""), "<u4").tobytes(), (row.text or "").encode())
                       for row in docs.collect())
    assert Counter((row.doc_id, bytes(row.ids), bytes(row.decoded)) for row in byte_merges.encode_texts(docs, path).collect()) == expected
    assert byte_merges.encode_texts(empty, path).count() == 0


def test_long_matches_merge_as_short_ones_do(monkeypatch):
    encoder = byte_merges.ByteMerges(vocabulary_path("byte_bpe_50k.tiktoken"))
    pick = random.Random(2)
    matches = ["".join(pick.choices("etaonrh", k=pick.randint(20, 200))).encode() for _ in range(200)] + [b"a" * n for n in range(90, 100)]
    together = encoder.merge(matches)
    monkeypatch.setattr(byte_merges, "WIDEST", 10)
    assert encoder.merge(matches) == together


def _rearranged(doc_id, text):
    units = re.findall(f"{SPACE}*[^\\x20\\x09-\\x0D]+|{SPACE}+", text)
    drawn = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, moved, order = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text) or moved % 100 >= 50:
        return len(units), "plain", None, None, text
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_rearranged_and_restored(docs, empty):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = Counter()
    for row in docs.collect():
        result = _rearranged(row.doc_id, row.text or "")
        expected[row.doc_id, *result, digest(result[-1]), digest(row.text or "")] += 1
    assert {key[2] for key in expected} == {"plain", "psm", "spm"}
    assert Counter(tuple(row) for row in fill_middle.transform(docs).collect()) == expected
    assert fill_middle.transform(empty).count() == 0


def test_cutting_splits_pieces_and_keeps_the_text():
    text = memoryview(b"0123456789")
    pieces = [(text, 0, 4), (text, 6, 6), (text, 4, 10)]
    for at in range(11):
        before, after = fill_middle.cut(pieces, at)
        assert fill_middle.written_out(before) == text[:at] and fill_middle.written_out(after) == text[at:]


def _near(one: str, other: str) -> bool:
    """Whether one edit turns one word into the other."""
    if one == other or abs(len(one) - len(other)) > 1:
        return False
    same = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))
    return one[same + (len(one) >= len(other)):] == other[same + (len(other) >= len(one)):]


def test_all_near_words_are_found(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "FREQUENT", 4)
    pick = random.Random(4)
    words = {"".join(pick.choices("abé", k=pick.randint(2, 9))) for _ in range(700)}
    for _ in range(200):
        word = "".join(pick.choices("etaoinshr", k=pick.randint(6, 60)))
        at = pick.randrange(len(word))
        words |= {word, word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1:]}
    found = spelling_variants.near_words(spark.createDataFrame([(word,) for word in words], "word string")).collect()
    assert Counter(map(tuple, found)) == Counter((a, b) for a in words for b in words if _near(a, b))


def test_words_get_their_usual_spelling(spark, empty):
    pick = random.Random(6)
    base = ["necessary", "Separate", "définition", "definition", "occurrence", "ÀLLÉES", "short", "banana"]
    words = pick.choices(base, [90, 60, 30, 200, 40, 20, 50, 30], k=9000)
    wrong = [word[:at] + pick.choice("xy") * pick.randint(0, 1) + word[at + 1:]
             for word in pick.choices(base, k=900) for at in [pick.choice([1, 3])]]
    texts = [" ".join(pick.sample(words + wrong, 150)) for _ in range(600)] + [None, "", "'; 1 2"]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]

    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda letter: letter[0].lower(), run)
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if drawn % 199 else run[:drawn % len(run)] + run[drawn % len(run) + 1:]] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in counts if _near(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 5 * counts[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    assert len(form) > 10
    found = spelling_variants.group_variants(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter(
        (word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items())
    assert spelling_variants.group_variants(empty).count() == 0


def test_chains_of_forms_lead_to_their_end(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(11)] + [("a", "w3"), ("b", "c")]
    found = spelling_variants.roots(spark.createDataFrame(chain, "word string, form string")).collect()
    assert {row.word: row.root for row in found} == {**{f"w{i}": "w11" for i in range(11)}, "a": "w11", "b": "c"}


def test_queries_give_the_digests_of_whole_texts(spark, small_dir):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    digests = {doc_id: hashlib.sha256(text.encode()).hexdigest() for doc_id, text in texts.items()}
    assert {row.doc_id: row.decoded_sha256 for row in queries.byte_pieces(spark, small_dir).collect()} == digests
    assert {row.doc_id: row.restored_sha256 for row in queries.rearranged_texts(spark, small_dir).collect()} == digests
    assert queries.word_forms(spark, small_dir).columns == ["word", "form", "root", "n", "n_near", "form_n"]
