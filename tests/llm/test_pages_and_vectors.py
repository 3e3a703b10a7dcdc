"""Web pages, archives and vectors, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import In

from ledgerline.llm import embedding_graph, html_blocks, warc

TEXT = "Some made-up words stand here and there. " * 6


@pytest.fixture(scope="module")
def pages(spark):
    menu = "<ul class=menu><li><a href=x>One</a><li><a href=y>Two</a></ul>"
    rows = [
        (1, "http://a.example", f"<html><title>T</title><script>'<p>no</p>'</script>{menu}<article><h1>Head &amp; line</h1><p>{TEXT}<p>Last  one.</p></article><footer>End</footer>"),
        (2, "http://b.example\n", f"<nav>Home</nav><article><p>{TEXT}</p></article><div class=comments><p>{TEXT}</p></div><foo"),
        (3, None, None), (4, "é", ""), (None, "z", "<p"), (6, "http://a.example/copy", ""),
    ]
    return spark.createDataFrame([(*row, "x") for row in rows], "page_id bigint, url string, html string, text string")


def test_main_text(pages):
    network = html_blocks.train(pages)
    got = {r["page_id"]: r["text"] for r in pages.select("page_id", html_blocks.main_text(F.col("html"), network).alias("text")).collect()}
    assert got == {1: f"Head & line\n\n{TEXT.strip()}\n\nLast one.", 2: TEXT.strip(), 3: "", 4: "", None: "", 6: ""}


def test_icons_take_no_text_with_them():
    article = f"<article><p>{TEXT}</p></article>"
    for icon in ("<svg/>", '<svg class="a>b" width="9" />', "<svg><path d=x /><title>no</title></svg>", "<svg-icon name=x></svg-icon>"):
        for after in ("", "<svg><title>no</title></svg>"):
            assert [block.text for block in html_blocks.blocks(icon + article + after)] == [TEXT.strip()]


def test_tags_left_open_cost_no_more_than_closed_ones():
    page = html_blocks.blocks("<b class=x>" * 30_000 + "<p>y</i></p>" * 30_000)  # minutes, if each block looked at all open tags
    assert len(page) == 30_000 and html_blocks.features(page[-2:]).shape[0] == 2
    # A new paragraph or item ends the one before, with the tags open in it.
    marks = [block.terms for block in html_blocks.blocks("<ul><li><b class=side>one<li>two<li><p class=side>three<div>four")]
    assert marks[0] != marks[1] == html_blocks.blocks("<ul><li>two")[0].terms and marks[3] == html_blocks.blocks("<ul><li><div>four")[0].terms


def test_a_long_page_is_read_apart_from_short_ones():
    sizes = [3, 0, html_blocks.GROUP_BLOCKS * 2, 5, 1, *[40] * 1000]
    groups = list(html_blocks._groups(sizes))
    assert sorted(k for group in groups for k in group) == [k for k, size in enumerate(sizes) if size]
    assert groups[0] == [2] and all(len(group) * max(sizes[k] for k in group) <= html_blocks.GROUP_BLOCKS for group in groups[1:])
    network = html_blocks.Network.fresh(np.random.default_rng(2))
    pages = [f"<p>{TEXT}</p>" * n for n in (1, 7, 0, 3)]
    assert html_blocks.main_texts(pages, network) == [html_blocks.main_texts([page], network)[0] for page in pages]


def test_archives_round_trip(spark, pages, tmp_path):
    warc.register(spark)
    folder = f"file://{tmp_path}/archives"
    warc.mark_revisits(pages).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    got = {r["page_id"]: r for r in read.collect()}
    for page in pages.collect():
        data, row = (page["html"] or "").encode(), got[page["page_id"]]
        assert row["payload_bytes"] == len(data)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if page["page_id"] in (4, 6) else ("response", None))
        assert row["payload"] is None if row["record_type"] == "revisit" else bytes(row["payload"]) == data
    assert read.where("record_type = 'revisit' AND url LIKE 'http%'").select("page_id").collect() == [(6,)]
    warc.mark_revisits(pages.limit(0)).write.format("warc").mode("append").save(f"{folder}-none")
    assert spark.read.format("warc").load(f"{folder}-none").count() == 0


def test_sizes_and_digests_are_those_of_the_payloads_read(spark, pages, tmp_path):
    warc.register(spark)
    # Payloads changed for the test after their headers' values were computed.
    changed = warc.mark_revisits(pages).withColumn("payload", F.concat("payload", F.lit(b"changed")))
    changed.write.format("warc").mode("append").save(f"file://{tmp_path}/archives")
    rows = warc.measured(spark.read.format("warc").load(f"file://{tmp_path}/archives")).where("record_type = 'response'").collect()
    assert len(rows) == 4 and all(bytes(r["payload"]).endswith(b"changed") for r in rows)
    for r in rows:
        assert (r["payload_bytes"], r["payload_digest"]) == (len(r["payload"]), base64.b32encode(hashlib.sha1(r["payload"]).digest()).decode())


def test_unwanted_records_are_jumped_over(tmp_path):
    def made(page, payload):
        return warc.packed(warc.record({"page_id": page, "url": None, "record_type": "response", "refers_to": None, "payload_digest": hashlib.sha1(payload).hexdigest(), "payload_bytes": len(payload), "payload": payload}, "2020-01-01T00:00:00Z"))

    first = bytearray(made(1, np.random.default_rng(1).bytes(500_000)))
    first[300_000:400_000] = b"\xff" * 100_000  # damaged for the test: reading it fails
    (tmp_path / "a.warc.gz").write_bytes(bytes(first) + made(2, b"second") + gzip.compress(gzip.decompress(made(3, b"third"))))
    reader = warc.ArchiveReader(f"file://{tmp_path}", True)
    assert list(reader.pushFilters([In(("page_id",), (2, 3))])) == []
    rows = [row for part in reader.partitions() for batch in reader.read(part) for row in batch.to_pylist()]
    assert [(row["page_id"], row["payload"]) for row in rows] == [(2, b"second"), (3, b"third")]
    with pytest.raises((OSError, EOFError, zlib.error)):
        whole = warc.ArchiveReader(f"file://{tmp_path}", True)
        list(whole.read(whole.partitions()[0]))


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    vectors = [(k, (centres[k % 40] + 0.18 * rng.standard_normal(16)).tolist()) for k in range(600)]
    rows = vectors + [(700, vectors[3][1]), (701, None), (702, []), (703, [0.0] * 16), (704, [float("nan")] + [1.0] * 15), (705, [None] + [1.0] * 15), (706, [1.0, 2.0]), (None, [1.0] * 16)]
    got = {r["vec_id"]: r for r in embedding_graph.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    sound = vectors + [rows[600]]
    unit = np.array([v for _, v in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[k]["n_links"] for k, _ in sound])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    assert got[700]["component_id"] == got[3]["component_id"] and not got[700]["kept"]
    assert all((got[k]["n_links"], got[k]["component_id"], got[k]["kept"]) == (0, k, True) for k in range(701, 707))
    assert got[None]["n_links"] == 0
