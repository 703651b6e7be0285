"""Operators on documents against brute-force versions, over small rows with odd cases.

All texts are made up for the tests, credentials included.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import (jaccard_join, line_dedup, merge_dropout, packing, quality_rules, secret_scan, substring_dedup,
                           token_planes)
from shelfcast.llm.tokens import vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, row string"


def _prose(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("aeinorst", k=pick.randint(2, 7))) for _ in range(count)]


def _rows() -> list[tuple]:
    passage = _prose(1, 60)
    base = _prose(2, 120)
    near = [*base[:60], "changed", *base[61:]]
    lines = "\n".join(" ".join(_prose(20 + i, 8)) for i in range(5))
    texts = {
        0: " ".join(base), 1: " ".join(base), 2: " ".join(near), 3: " ".join([*_prose(3, 40), *passage, *_prose(4, 30)]),
        4: " ".join([*_prose(5, 9), *passage]), 5: None, 6: "", 7: " \n\t ", 8: "one two", 9: "two one", 10: "one two",
        11: lines + "\nfirst tail", 12: "a head\n\n" + lines, 13: "x\n" * 9, 14: " ".join(_prose(6, 30_000)), 15: "   é\x0bü",
    }
    rows = [(key, text, "clash", "clash") for key, text in texts.items()]
    return [*rows, rows[3], rows[12], rows[12], (None, " ".join(base), None, None), (4, "another text of a used id", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts_match_a_plain_count(docs, empty):
    def plain(text):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + step for i, window in enumerate(windows) if often[window] > 1 for step in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)

    rows = quality_rules.judge(docs).select("row.text", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "kept").collect()
    assert [tuple(row)[1:5] for row in rows] == [plain(row.text) for row in rows]
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == sum(row.kept for row in rows)
    assert quality_rules.keep_good(empty).count() == 0


def test_prose_in_a_language_without_stop_words_is_kept(spark):
    text = " ".join(_prose(12, 200))
    rows = [(i, text, lang) for i, lang in enumerate(["pl", "en", "en-GB", None, "est"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {row.doc_id for row in quality_rules.keep_good(docs).collect()} == {0, 4}
    assert {row["row"].doc_id for row in quality_rules.judge(docs).filter("kept").collect()} == {0, 4}


def test_passages_of_earlier_documents_go(docs, empty):
    rows, first = docs.select("doc_id", "text").collect(), {}
    words = [WORD.findall(row.text or "") for row in rows]
    for row, own in zip(rows, words):
        for i in range(len(own) - 12 if row.doc_id is not None else 0):
            window = tuple(own[i:i + 13])
            first[window] = min(first.get(window, row.doc_id), row.doc_id)
    expected = Counter()
    for row, own in zip(rows, words):
        keep = [True] * len(own)
        for i in range(len(own) - 12 if row.doc_id is not None else 0):
            if first[tuple(own[i:i + 13])] < row.doc_id:
                keep[i:i + 13] = [False] * 13
        kept = [word for word, stays in zip(own, keep) if stays]
        expected[row.doc_id, len(own), len(own) - len(kept), " ".join(kept)] += 1
    assert Counter(tuple(row)[:4] for row in substring_dedup.remove_repeats(docs).collect()) == expected
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_similar_documents_are_linked_and_one_stays(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for row in rows:
        words = WORD.findall(row.text or "")
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = [sum(i != j and bool(a) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    found = jaccard_join.join_similar(docs).collect()
    assert Counter((row.doc_id, row.n_links) for row in found) == Counter((row.doc_id, n) for row, n in zip(rows, links))
    assert {row.doc_id: row.component_id for row in found if row.doc_id is not None}[2] == 0
    kept = jaccard_join.keep_one(docs)
    ids = Counter(row.doc_id for row in kept.select("doc_id").collect())
    assert kept.columns == docs.columns
    assert ids == Counter({**dict.fromkeys([0, 3, 5, 6, 7, 8, 9, 11, 13, 14, 15], 1), 4: 2})
    assert jaccard_join.join_similar(empty).count() == jaccard_join.keep_one(empty).count() == 0


def test_groups_larger_than_a_block_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    base = _prose(7, 200)
    texts = [" ".join([*base[:i * 5], f"new{i}", *base[i * 5 + 1:]]) for i in range(1, 20)]
    found = jaccard_join.join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(row.n_links, row.component_id) for row in found} == {(18, 0)}


def test_chains_are_compared_band_by_band(spark, monkeypatch):
    """Each text is similar to the next one only, so a whole chain is a group with few links."""
    monkeypatch.setattr(jaccard_join, "BLOCK", 2)
    base = _prose(8, 2700)
    texts = [" ".join(base[i * 20:i * 20 + 300]) for i in range(120)]
    ways = []
    monkeypatch.setattr(jaccard_join, "_places", lambda *tables, places=jaccard_join._places: ways.append(places(*tables)) or ways[0])
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: (row.n_links, row.component_id) for row in jaccard_join.join_similar(rows).collect()}
    assert found == {i: (1 if i in (0, 119) else 2, 0) for i in range(120)}
    assert not ways[0].select(F.inline("places")).filter("not whole").isEmpty()


def test_banding_meets_its_shares():
    bands, rows = jaccard_join.banding(0.8, 0.9999, 0.1)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.9999 and 1 - (1 - 0.4 ** rows) ** bands <= 0.1
    assert 1 - (1 - 0.4 ** (rows - 1)) ** math.ceil(math.log(1e-4) / math.log1p(-0.8 ** (rows - 1))) > 0.1


def test_without_a_filter_of_candidates_the_result_is_the_same(docs, monkeypatch):
    filtered = Counter(map(tuple, jaccard_join.join_similar(docs).collect()))
    monkeypatch.setattr(jaccard_join, "FILTER_BYTES", 0)
    assert Counter(map(tuple, jaccard_join.join_similar(docs).collect())) == filtered


def test_later_runs_of_lines_go(docs, empty):
    rows = line_dedup.cut_repeats(docs).select("row.*", "n_lines", "n_removed", "kept_text").toPandas()
    of = {row.doc_id: row for row in rows.itertuples(index=False) if row.doc_id == row.doc_id}
    assert of[12].kept_text == "a head\n" and of[12].n_removed == 5
    assert of[11].n_removed == of[0].n_removed == of[6].n_removed == 0
    assert of[13].kept_text.count("x") == 3
    assert len(rows) == docs.count() and line_dedup.cut_repeats(empty).count() == 0


def test_a_single_repeated_line_goes_if_it_has_enough_words(spark):
    notice, passage = "Printed with the kind permission of all", " ".join(_prose(9, 60))
    texts = [f"one\n{notice}\n}}", f"two\n}}\n{notice}", passage, passage, "a b c\nd e\nfour", "five\na b c\nd e", "d e\nsix"]
    rows = line_dedup.cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    kept = {row["row"].doc_id: row.kept_text for row in rows}
    assert kept == dict(enumerate([texts[0], "two\n}", passage, "", texts[4], "five", texts[6]]))


def test_repeated_lines_equal_a_plain_search(spark):
    pick = random.Random(17)
    lines = ["a", "b", "}", "four words are here", "five words are in here", "", "  "]
    texts = ["\n".join(pick.choices(lines, k=pick.randint(0, 14))) for _ in range(60)]
    texts += [texts[3] + "\n" + texts[5], "\n".join(["a", "b"] * 20), "\n".join(["a", "b"] * 20)]
    seen, expected = [], {}
    for key, text in enumerate(texts):
        numbered = [(at, line) for at, line in enumerate(text.split("\n")) if WORD.search(line)]
        own, gone = [line for _, line in numbered], set()
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                run = own[start:end]
                if len(run) >= 3 or sum(len(WORD.findall(line)) for line in run) >= 5:
                    if any(run == past[i:i + len(run)] for past in [*seen, own[:start]] for i in range(len(past) - len(run) + 1)):
                        gone.update(at for at, _ in numbered[start:end])
        seen.append(own)
        expected[key] = "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)
    rows = line_dedup.cut_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)).collect()
    assert {row["row"].doc_id: row.kept_text for row in rows} == expected


def test_secrets_are_found_and_replaced(spark, docs, empty):
    key, code = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2
    texts = [f'é token = "{code}" and {key}.', "password: short", "PASSWD=longenough1;", None]
    rows = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = [[(span.kind, span.start, span.end) for span in row.spans] for row in rows]
    assert spans == [[("assign", 2, 43), ("hex", 11, 43), ("access", 49, 69)], [], [("assign", 0, 18)], []]
    assert [row.redacted for row in rows] == ['é token = "[secret]" and [secret].', texts[1], "PASSWD=[secret];", None]
    assert secret_scan.scan(docs).select("row.*").columns == docs.columns
    assert secret_scan.scan(empty).count() == 0


def test_learned_formats_tell_held_out_credentials_from_words():
    pick = random.Random(3)
    credential = lambda: "".join(pick.choices("ABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=24))
    word = lambda: "".join(pick.choices("aeinorst", k=pick.randint(16, 24)))
    formats = secret_scan.Formats([credential() for _ in range(400)], [word() for _ in range(400)])
    assert all(formats.matches(credential()) for _ in range(200))
    assert not any(formats.matches(word()) for _ in range(200))


def test_bare_tokens_of_a_format_without_a_pattern_are_found(spark):
    """The tokens are made up.  Some are assigned to a name, which labels their format; the others stand bare."""
    pick = random.Random(11)
    token = lambda: "gx_" + "".join(pick.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=33))
    word = lambda: "".join(pick.choices("aeinorst", k=pick.randint(16, 22)))
    bare = [token() for _ in range(150)]
    texts = [*(f"{word()} token = {token()} {word()}" for _ in range(150)), *(f"{word()} {secret} {word()}" for secret in bare),
             *(f"{word()} {pick.randint(10 ** 15, 10 ** 16)} www{i % 9}.site.example {word()}" for i in range(150))]
    rows = secret_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {row["row"].doc_id: [row["row"].text[span.start:span.end] for span in row.spans if span.kind == secret_scan.FORMAT]
             for row in rows}
    assert found == {i: [bare[i - 150]] if 150 <= i < 300 else [] for i in range(450)}


def _ids(text: str | None) -> bytes:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()


def test_packing_places_every_id_once(docs, empty):
    path = vocabulary_path("word_bpe_49k.json")
    pieces = packing.pack(docs, path, 2).toPandas().sort_values(["sequence_id", "offset"])
    sizes = pieces.groupby("sequence_id").length
    assert sizes.sum().max() <= packing.WINDOW and (pieces.offset == sizes.cumsum() - pieces.length).all()
    whole = pieces[(pieces.doc_id == 14)].sort_values("start")
    assert b"".join(whole.ids) == _ids(docs.filter("doc_id = 14").first().text)
    assert pieces.length.sum() == sum(len(_ids(row.text)) // 4 for row in docs.select("text").collect())
    assert packing.pack(empty, path, 2).count() == 0


def test_fullest_finds_the_best_sum():
    pick = random.Random(5)
    for _ in range(200):
        lengths = sorted(set(pick.choices(range(1, 40), k=4)))
        waiting = {length: [None] * pick.randint(1, 3) for length in lengths}
        room, sums = pick.randint(0, 80), {0}
        for length, waits in waiting.items():
            sums = {total + length * some for total in sums for some in range(len(waits) + 1)}
        chosen = packing.fullest(waiting, lengths, room)
        assert sum(chosen) == max(total for total in sums if total <= room)
        assert all(count <= len(waiting[length]) for length, count in Counter(chosen).items())


def test_token_files_read_back_in_order(docs, empty):
    path = vocabulary_path("word_bpe_49k.json")
    rows = sorted(token_planes.read(token_planes.write(docs, path, 2)).collect(), key=lambda row: row.start)
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == Counter((row.doc_id, _ids(row.text)) for row in docs.collect())
    assert [row.start for row in rows] == [sum(row.n_tokens for row in rows[:i]) for i in range(len(rows))]
    assert [row.doc_id for row in rows[1:]] == sorted(row.doc_id for row in rows[1:]) and rows[0].doc_id is None
    assert token_planes.read(token_planes.write(empty, path, 2)).count() == 0


def test_merge_dropout_varies_and_decodes(docs, empty):
    path = vocabulary_path("piece_bpe_32k.model")
    plain = merge_dropout.MergeDropout(path, 0, 0.0)
    texts = ["two  spaces, and\nlines. ", " ".join(_prose(8, 300)), "emoji 😀 \x00", "   "]
    for text in texts:
        assert np.frombuffer(plain.encode(text), "<u4").tolist() == plain.model.encode(text)
    one, other = merge_dropout.MergeDropout(path, 1, 0.2), merge_dropout.MergeDropout(path, 2, 0.2)
    assert one.encode(texts[1]) == merge_dropout.MergeDropout(path, 1, 0.2).encode(texts[1]) != other.encode(texts[1])
    for text in [*texts, "its own ▁ mark"]:
        assert one.decode(one.encode(text)) == other.decode(other.encode(text)) == text
    rows = merge_dropout.encode_texts(docs, path).collect()
    assert Counter((row.doc_id, row.decoded) for row in rows) == Counter((row.doc_id, row.text or "") for row in docs.collect())
    assert merge_dropout.encode_texts(empty, path).count() == 0


def test_every_occurrence_of_a_long_word_is_varied_by_itself():
    path = vocabulary_path("piece_bpe_32k.model")
    plain, varied = merge_dropout.MergeDropout(path, 0, 0.0), merge_dropout.MergeDropout(path, 0, 0.1)
    ids = np.frombuffer(varied.encode(" ".join(["understanding"] * 2000)), "<u4").tolist()
    pieces = varied.model.id_to_piece(ids)
    starts = [i for i, piece in enumerate(pieces) if piece.startswith(merge_dropout.SPACE)]
    forms = Counter(tuple(ids[start:end]) for start, end in zip(starts, [*starts[1:], len(ids)]))
    usual, count = forms.most_common(1)[0]
    merges = len(" understanding") - len(usual)
    # Other routes can lead to the usual pieces too, so they are more frequent than texts without a skip.
    assert list(usual) == plain.model.encode("understanding") and len(forms) > 20
    assert 0.9 ** merges < count / 2000 < 0.9


def test_pieces_equal_plain_merging_with_the_same_skips():
    encoder = merge_dropout.MergeDropout(vocabulary_path("piece_bpe_32k.model"), 3, 0.2)
    rank = {encoder.model.id_to_piece(i): -encoder.model.get_score(i) for i in range(encoder.model.vocab_size())
            if not (encoder.model.is_byte(i) or encoder.model.is_control(i) or encoder.model.is_unknown(i))}

    def merged(chunk, first, gaps):
        parts, passed, left = [*chunk.replace(" ", merge_dropout.SPACE)], set(), first
        while True:
            # A pair is known by where it begins and ends, so a skipped one stays out until a neighbour merges.
            ends = [0, *np.cumsum([len(part) for part in parts]).tolist()]
            pairs = [(rank[a + b], ends[i], i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                     if a + b in rank and (ends[i], ends[i + 1], ends[i + 2]) not in passed]
            if not pairs:
                return parts
            _, _, at = min(pairs)
            if left:
                left, parts[at:at + 2] = left - 1, [parts[at] + parts[at + 1]]
            else:
                passed.add(tuple(ends[at:at + 3]))
                left = next(gaps)

    for seed in range(40):
        text = " ".join([*_prose(seed, 60), "understanding " * 3, "internationalisation" * 4])
        chunks = merge_dropout.CHUNK.findall(" " + text)
        firsts, gaps = encoder.gaps(text, len(chunks))
        expected = []
        for chunk, first in zip(chunks, firsts):
            expected += merged(chunk, first, gaps)
        assert encoder.model.id_to_piece(np.frombuffer(encoder.encode(text), "<u4").tolist()) == expected
