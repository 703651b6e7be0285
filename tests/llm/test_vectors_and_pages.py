"""Vectors, pages and components against plain versions; all rows are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import embedding_dedup, staging, warc_bundles
from shelfcast.llm.components import components


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (5, 4), (4, 5)]
    found = {row.id: row.component for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}, 4: 4, 5: 4}


def test_vector_links_match_double_precision(spark):
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(12, 32))
    near = (np.repeat(centres, 10, axis=0) + pick.normal(size=(120, 32)) * 0.21).astype(np.float32)
    rows = [(i, vector.tolist()) for i, vector in enumerate(near)]
    odd = [(200, None), (201, [0.0] * 32), (202, [float("nan")] * 32), (203, [1.0, None]), (204, near[0].tolist()), (205, [1.0]), rows[1]]
    found = embedding_dedup.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), block=16).collect()
    all_near = np.vstack([near, near[:1]]).astype(float)
    unit = all_near / np.linalg.norm(all_near, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    ids = [*range(120), 204]
    expected = dict(zip(ids, (linked.sum(1) - 1).tolist())) | dict.fromkeys([200, 201, 202, 203, 205], 0)
    assert {row.vec_id: row.n_links for row in found} == expected and len(found) == len(expected)
    assert 0 < linked.sum() - len(ids) < 2000
    assert {row.vec_id: row.component_id for row in found}[204] == 0


def test_archives_read_back(spark):
    long, large = "é" * 600, "x" * 3_000_000
    rows = [(1, "http://a", long), (2, None, long), (3, "http://c", long), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
            (7, "u", large), (None, "u", long), (3, "http://c", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc_bundles.write(pages)
    found = sorted(map(tuple, warc_bundles.read(index).drop("payload").collect()), key=str)
    digest = lambda text: hashlib.sha1((text or "").encode()).hexdigest()
    expected = [(page, len((html or "").encode()), digest(html), "revisit" if page in (1, 2) else "response",
                 3 if page in (1, 2) else None) for page, _, html in rows]
    assert found == sorted(expected, key=str)
    assert warc_bundles.read(index.filter("page_id = 7")).first().payload == large.encode()
    assert warc_bundles.read(warc_bundles.write(pages.limit(0))).count() == 0


def test_large_files_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(staging, "READ_BYTES", 1 << 20)
    pages = spark.createDataFrame([(i, "u", f"{i}" * 200_000) for i in range(10, 40)], "page_id long, url string, html string")
    found = warc_bundles.read(warc_bundles.write(pages)).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert len(found) == 30 and len({row.task for row in found}) > 5


def test_bundles_are_plain_zstandard(tmp_path):
    import zstandard

    bundle = warc_bundles.Bundle(str(tmp_path / "a.zst"))
    records = [warc_bundles.record(i, "u", bytes([65 + i]) * 700_000, "0", None) for i in range(5)]
    places = [bundle.add(record) for record in records]
    bundle.close()
    assert len({frame for frame, _ in places}) > 1
    with open(tmp_path / "a.zst", "rb") as file:
        assert zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read() == b"".join(records)
