"""Quality scores, benchmark passages, licences, URLs and archives over small rows."""

import gzip
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import license_catalogue, quality
from larder.llm.decontamination import drop_contaminated, find_contamination
from larder.llm.licenses import scan_licenses
from larder.llm.url_filter import judge_urls
from larder.llm.warc import archive_pages, arrow_uri, register

from .conftest import LONG, TEXTS, WORDS


def test_quality_learns_and_keeps_rows(spark, docs, no_docs):
    # Made-up texts: shouting is labelled 0, plain sentences 1; every third is held out.
    rng = np.random.default_rng(0)
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(WORDS, 40))
        rows.append((i, text.upper() + "!!!" if i % 2 else text, 1 - i % 2))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = quality.train_quality_model(table.drop("label"), table.filter("doc_id % 3 != 0"))
    scores = {r.doc_id: r.score for r in quality.score_quality(table, model).collect()}
    assert all((scores[i] > 0.5) == bool(label) for i, _, label in rows if i % 3 == 0)

    odd = quality.score_quality(docs, model)  # replaces the column that is named like the score
    assert sorted(odd.columns) == sorted(docs.columns)
    assert all(0 <= r.score <= 1 for r in odd.collect()) and odd.count() == len(TEXTS)
    untrained = quality.train_quality_model(no_docs, table)
    assert untrained.score(quality.text_features(pa.array(["a"])))[0] == 0.5


def test_benchmark_passages(spark, docs, no_docs):
    passage = " ".join(WORDS[2:16])
    long_words = LONG.split()
    items = spark.createDataFrame(
        [(1, passage + "!"), (2, " ".join(long_words[40:60])), (3, None), (4, "--"), (5, "One, two."), (2, "parrot")],
        "item_id bigint, text string",
    )
    # Several blocks of items and one for all give the same.
    for block_bytes in (80, 1 << 20):
        found = {r.doc_id: r for r in find_contamination(docs, items, block_bytes=block_bytes).collect()}
        assert (found[1].n_words, found[1].n_hit, found[1]["items"]) == (19, 15, ["1", "2"])
        assert found[3].n_hit == 15 and found[1].contaminated
        assert (found[7].n_hit, found[7]["items"], found[7].contaminated) == (20, ["2"], False)
        assert found[9].n_hit == found[10].n_hit == 2
        assert all(found[i].n_words == 0 and not found[i].contaminated for i in (4, 5, 6))
        assert len(found) == len(TEXTS)
    kept = {r.doc_id for r in drop_contaminated(docs, items).collect()}
    assert kept == {i for i, r in found.items() if not r.contaminated}
    assert find_contamination(docs, items.filter("false")).filter("n_hit > 0").count() == 0
    assert find_contamination(no_docs, items).count() == 0


def test_licenses(spark, docs, no_docs):
    mit = license_catalogue.MIT
    rows = [
        (1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace("SUBLICENSE", "sublicence")),
        (2, mit + "\nand more"),
        (3, "a text\nLicenced under the  MIT licence!\nReleased under CC BY-NC 4.0."),
        (4, None),
    ]
    texts = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: (r.licenses, r.whole_text) for r in scan_licenses(texts, license_catalogue.known_texts()).collect()}
    assert found == {1: (["MIT"], "MIT"), 2: ([], None), 3: (["CC-BY-NC-4.0", "MIT"], None), 4: ([], None)}
    assert scan_licenses(docs, license_catalogue.known_texts()).filter("size(licenses) > 0").count() == 0
    assert scan_licenses(no_docs, license_catalogue.known_texts()).count() == 0


def test_full_license_texts(spark):
    # Made-up owners.
    heads = [
        "MIT License\n\nCopyright (c) 2020 Somebody",
        "The MIT License (MIT)\n\n(c) 2020 Somebody",
        "© Somebody\nAll rights reserved.",
    ]
    bsd = license_catalogue.TEXTS["BSD-3-Clause"][0]
    texts = [("MIT", f"{head}\n\n{license_catalogue.MIT}\n") for head in heads]
    texts += [("BSD-3-Clause", f"BSD 3-Clause License\n\nCopyright 2020, Somebody\nAll rights reserved.\n\n{bsd}")]
    texts += [(spdx, license_catalogue.stored_text(spdx)) for spdx in license_catalogue.FILES]
    # The same terms with each paragraph on one line.
    texts += [("ISC", "\n\n".join(p.replace("\n", " ") for p in license_catalogue.ISC.split("\n\n")))]
    apache = license_catalogue.stored_text("Apache-2.0")
    texts += [("Apache-2.0", apache[: apache.index("APPENDIX")]), (None, apache.replace("perpetual", "yearly"))]
    rows = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.whole_text for r in scan_licenses(rows, license_catalogue.known_texts()).collect()}
    assert found == {i: spdx for i, (spdx, _) in enumerate(texts)}


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/x", "allow"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    expected = {
        "http://A.com/xyz?q=/": ("a.com", "/xyz", "a.com/x", "block"),
        "http://c.b.a.com/x#f": ("c.b.a.com", "/x", "b.a.com/x", "allow"),
        "http://aa.com/x": ("aa.com", "/x", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "a.com/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    # The smallest filter lets everything through; the exact join still decides.
    for blocks in (1, 1 << 16):
        pages = spark.createDataFrame([(url, "old") for url in [*expected, None]], "url string, rule string")
        judged = judge_urls(pages, rules, blocks).collect()
        assert len(judged) == len(expected) + 1
        assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judged} == expected
    assert judge_urls(pages.filter("false"), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.filter("false")).collect()} == {"allow"}


def test_archives(spark, scratch):
    rows = [(1, "http://a", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "é", "日本\r\n\r\nx" * 999)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in archive_pages(pages, scratch + "/all").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2),
        2: ("response", None),
        3: ("revisit", 4),
        4: ("response", None),
        5: ("response", None),
    }
    assert found[5].payload_bytes == len(rows[4][2].encode())
    assert found[4].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    # Small payloads are not worth a revisit; the payloads come back whole.
    archive_pages(pages, scratch + "/some", revisit_bytes=5)
    records = spark.read.format("warc").load(scratch + "/some").filter("record_type = 'response'").collect()
    assert sorted(bytes(r.payload).decode() for r in records) == sorted(html or "" for _, _, html in rows)
    assert archive_pages(pages.filter("false"), scratch + "/none").count() == 0


def test_archived_pages_keep_long_ids(spark, scratch):
    ids = [f"123e4567-e89b-12d3-a456-42661417400{i}" for i in range(3)]
    pages = spark.createDataFrame([(i, "u", "same") for i in ids], "page_id string, url string, html string")
    found = {r.page_id: r.refers_to for r in archive_pages(pages, scratch + "/long").collect()}
    assert found == {ids[0]: ids[2], ids[1]: ids[2], ids[2]: None}


@pytest.mark.parametrize("packed", ["plain", "members", "whole"])
def test_archives_of_other_tools(spark, scratch, packed):
    # Made-up records as other tools write them: odd or absent sizes in the HTTP headers.
    def record(kind, number, http, body):
        data = (http + "\r\n").encode() + body if http else body
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{number}>\r\n"
        head += "Content-Type: application/http;msgtype=response\r\n" if http else "Content-Type: text/plain\r\n"
        return f"{head}Content-Length: {len(data)}\r\n\r\n".encode() + data + b"\r\n\r\n"

    ok = "HTTP/1.1 200 OK\r\n"
    records = [
        record("warcinfo", 0, "", b"software: none"),
        record("response", 1, ok, b"hello world"),
        record("response", 2, ok + "Content-Length: 11, 11\r\n", b"hello world"),
        record("response", 3, ok + "Content-Length: 5\r\n", b"hello\r\n\r\nworld"),
        record("revisit", 4, ok + "Content-Length: 11\r\n", b""),
        record("revisit", 5, ok + "Content-Length: many\r\n", b""),
    ]
    data = b"".join(gzip.compress(r) for r in records) if packed == "members" else b"".join(records)
    with open(f"{scratch}/other.warc", "wb") as out:
        out.write(gzip.compress(data) if packed == "whole" else data)
    register(spark)
    for with_payload in ("true", "false"):
        rows = spark.read.format("warc").option("payload", with_payload).load(scratch).collect()
        assert {r.record_id[-1]: r.payload_bytes for r in rows} == {"0": 14, "1": 11, "2": 11, "3": 14, "4": 11, "5": None}
    read = spark.read.format("warc").load(scratch).filter("record_type = 'response'")
    payloads = {r.record_id[-1]: bytes(r.payload) for r in read.collect()}
    assert payloads == {"1": b"hello world", "2": b"hello world", "3": b"hello\r\n\r\nworld"}


def test_revisits_name_their_profile_and_s3_is_understood(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id bigint, url string, html string")
    archive_pages(pages, scratch + "/pages").count()
    text = b"".join(gzip.open(f).read() for f in Path(scratch, "pages").glob("*.gz"))
    assert text.count(b"WARC-Profile: http") == text.count(b"WARC-Type: revisit") == 1
    assert arrow_uri("s3a://bucket/a b") == "s3://bucket/a b" and arrow_uri("file:///x") == "file:///x"
