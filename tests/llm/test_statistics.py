"""Whitened embeddings, host rules and source divergence against plain Python."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.llm import queries
from larder.llm.host_rules import judge_by_host, shrunk_rates
from larder.llm.source_divergence import audit_sources
from larder.llm.whitening import polar_factor, top_components, whiten_embeddings

from .conftest import TEXTS


def test_components_of_difficult_matrices():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 40):
        turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
        for values in (rng.random(size), np.ones(size), 10.0 ** -np.arange(size), np.arange(size) > size // 2):
            matrix = (turn * values) @ turn.T
            matrix = (matrix + matrix.T) / 2
            found, vectors = top_components(matrix, 4)
            assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-12)
            assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
            assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(polar_factor(np.diag([3.0, -0.5, 1e-9])), np.diag([1, -1, 1]), atol=1e-12)


def whitened(vectors):
    """By plain Python and numpy: deviation, components' shares and whitened entries by id."""
    usable = {i: v for i, v in vectors if v and all(c is not None and math.isfinite(c) for c in v)}
    grid = {i: tuple(math.floor(256 * c) for c in v) for i, v in usable.items()}
    fit = np.array(sorted(set(grid.values())))
    n, total = len(fit), fit.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, turn = values[::-1], turn[:, ::-1]
    for i, x in grid.items():
        off = [n * int(a) - int(b) for a, b in zip(x, total, strict=True)]
        rows = [(k + 1, values[k] / values.sum(), off @ turn[:, k] / n / np.sqrt(values[k])) for k in range(4)]
        yield i, n, sum(a * a for a in off), rows


def check_whitened(got, vectors):
    rows = defaultdict(dict)
    for row in got:
        rows[row[0]][row.component] = row
    expected = list(whitened(vectors))
    assert sorted(rows) == sorted(i for i, *_ in expected)
    signs = {}
    for i, n, deviation, parts in expected:
        for k, share, value in parts:
            row = rows[i][k]
            assert (row.n, row.deviation) == (n, deviation)
            assert row.explained == pytest.approx(share, rel=1e-9)
            assert abs(row.identity_error) < 1e-9
            if abs(value) > 0.1:
                signs.setdefault(k, row.whitened * value > 0)
            assert abs(row.whitened - (value if signs.get(k, True) else -value)) < 1e-8 or abs(value) <= 0.1
        assert len(rows[i]) == 4


def test_whitening_of_stored_embeddings(spark, data_dir):
    got = queries.whitened_embeddings(spark, f"{data_dir}/sf0.001").collect()
    stored = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet").select("vec_id", "embedding")
    check_whitened(got, [tuple(r) for r in stored.collect()])


def test_whitening_leaves_out_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(c) for c in rng.standard_normal(6) * [5, 4, 3, 2, 1, 1]]) for i in range(50)]
    vectors += [(60, vectors[0][1]), (61, None), (62, []), (63, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (64, [math.nan] * 6)]
    vectors += [(65, [math.inf] * 6), (None, vectors[1][1])]
    schema = "name bigint, place array<double>, component string"
    odd = spark.createDataFrame([(*v, "x") for v in [*vectors, (66, [1.0, 2.0]), (67, [1e300] * 6)]], schema)
    got = whiten_embeddings(odd, "name", "place")
    assert got.columns[0] == "name"
    check_whitened([r for r in got.collect() if r.name is not None], [v for v in vectors if v[0] is not None])
    assert got.filter("name IS NULL").count() == 4
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], schema)
    assert whiten_embeddings(same, "name", "place").count() == 0
    assert whiten_embeddings(odd.filter("false"), "name", "place").count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [3.0, 2.0], "")], schema)
    assert sorted(abs(r.whitened) for r in whiten_embeddings(line, "name", "place").collect()) == [1.0, 1.0]


def counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = len(re.findall("[#*$%&|<>]", text))
    found = len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)
    return *found, len(words) < 50 or 100 * len(covered) > 50 * len(words)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_counts(spark, data_dir, folder):
    stored = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("doc_id", "text").collect()
    got = queries.documents_judged_by_host(spark, f"{data_dir}/{folder}").collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {r.doc_id: counts(r.text) for r in stored}
    assert len(got) == len(stored) and not any(r.kept and r.base_failed for r in got)


def test_hosts_that_fail_too_often_lose_all_documents(spark, no_docs):
    good = " ".join(f"word{i}" for i in range(80))
    faulty = good + " # # # # # # # # #"  # breaks only a rule for hosts
    rows = [(i, good if i % 50 else faulty, f"good{i % 7}") for i in range(700)]
    rows += [(1000 + i, good if i % 10 == 0 else faulty, "bad") for i in range(300)]
    rows += [(2000, good, "small"), (2001, faulty, None), (2002, None, None), (None, good, "bad"), (1000, good, "bad")]
    made = spark.createDataFrame(rows, "doc_id bigint, text string, site string")
    got = judge_by_host(made.selectExpr("*", "1 AS host", "2 AS part"), made["site"]).collect()
    assert len(got) == len(rows)
    dropped = {r.doc_id for r in got if not r.kept}
    assert dropped == {None, 2002, *range(1000, 1300)}
    assert judge_by_host(no_docs, no_docs["lang"]).count() == 0
    odd = spark.createDataFrame([(i, t, "x") for i, t in TEXTS.items()], made.schema)
    assert {r.doc_id: tuple(r)[1:4] for r in judge_by_host(odd, odd["site"]).collect()} == {
        i: counts(t)[:3] for i, t in TEXTS.items()
    }


def test_small_hosts_are_drawn_to_the_rate_of_all(spark):
    hosts = [(f"h{i}", 1000, 100 + 20 * i, 300) for i in range(10)] + [("one", 1, 1, 0), ("two", 2, 0, 2)]
    made = spark.createDataFrame(hosts, "host string, n bigint, varied bigint, alike bigint")
    got = {r.host: r for r in shrunk_rates(made, ["varied", "alike"]).collect()}
    assert abs(got["h0"].varied - 0.1) < 0.01 and abs(got["h9"].varied - 0.28) < 0.01
    assert 0.17 < got["two"].varied < 0.19 < got["one"].varied < 0.25
    assert len({r.alike for r in got.values()}) == 1 and abs(got["one"].alike - 0.3) < 0.001


def differences(docs, least, top):
    """The audit by plain Python; ``docs`` has (lang, source, text)."""
    seen, used = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        seen[lang].update(set(terms))
        used[lang, None].update(terms)
        used[lang, source].update(terms)
    kept = {lang: [t for t, n in seen[lang].items() if n >= least] for lang in seen}
    shares = {}
    for (lang, source), found in used.items():
        total = sum(found[t] for t in kept[lang]) + 2 * len(kept[lang])
        shares[lang, source] = {t: 1 + 10**9 * (found[t] + 2) // total for t in kept[lang]}

    def far(p, q):
        return (p - q) ** 2 // (p + q)

    for (lang, source), p in shares.items():
        if source is None:
            continue
        pairs = [
            (-sum(far(p[t], q[t]) for t in p), item)
            for (other_lang, item), q in shares.items()
            if other_lang == lang and item not in (None, source)
        ]
        q = shares[lang, None]
        terms = [(-far(p[t], q[t]), t) for t in p if used[lang, source][t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs, key=order)), ("term", sorted(terms, key=order)[:top])):
            yield from ((lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found))


def order(entry):
    return entry[0], entry[1].encode()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_differences_of_stored_documents(spark, data_dir, folder):
    stored = spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").select("lang", "source", "text")
    got = queries.source_differences(spark, f"{data_dir}/{folder}").collect()
    assert sorted(map(tuple, got)) == sorted(differences(map(tuple, stored.collect()), 10, 10))


def test_source_differences_of_odd_documents(spark, no_docs):
    texts = [*TEXTS.values(), "A a É é Ünder x1y", "a a a b", "B b c c"] * 2
    rows = [(text, ("en", None, "de")[i % 3], ("x", "y", None, "z", "")[i % 5], i) for i, text in enumerate(texts)]
    rows += [("alone", "fr", "x", 0), (None, "it", "x", 0), ("", "it", "y", 0)]
    odd = spark.createDataFrame(rows, "text string, lang string, source string, term bigint")
    for least in (1, 2):
        got = sorted(map(tuple, audit_sources(odd, least, 3).collect()))
        assert got == sorted(differences([(r[1], r[2], r[0]) for r in rows], least, 3))
    assert audit_sources(no_docs.selectExpr("*", "lang AS source")).count() == 0
