"""Exact copies, near copies and repeated lines against brute force over small rows."""

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest

from larder.llm import near_dedup
from larder.llm.exact_dedup import drop_copies, find_copies
from larder.llm.line_dedup import drop_repeated_lines, line_key
from larder.llm.near_dedup import drop_near_copies, find_near_copies

from .conftest import TEXTS

SPACE = "[\x20\x09-\x0d]+"


def spaced(text):
    return re.sub(SPACE, " ", text or "")


# With one bucket bit nearly all blocks meet in a bucket and are told apart by rank.
@pytest.mark.parametrize("bits", [64, 1])
def test_exact_copies(docs, bits):
    rows = docs.unionByName(docs.filter("doc_id IN (1, 7)"))
    got = sorted(tuple(r) for r in find_copies(rows, block_bytes=512, bucket_bits=bits).collect())
    ids = [*TEXTS, 1, 7]
    expected = []
    for i in TEXTS:
        same = [j for j in ids if spaced(TEXTS[j]) == spaced(TEXTS[i])]
        digest = hashlib.sha256(spaced(TEXTS[i]).encode()).hexdigest()
        flags = [min(same) == i] + [False] * (ids.count(i) - 1)
        expected += [(i, min(same), len(same), flag, digest) for flag in flags]
    assert got == sorted(expected)


def test_dropping_exact_copies_keeps_columns_and_one_row(docs, no_docs):
    kept = drop_copies(docs.unionByName(docs.filter("doc_id = 7")))
    assert kept.columns == docs.columns
    expected = sorted({spaced(t): i for i, t in sorted(TEXTS.items(), reverse=True)}.values())
    assert sorted(r.doc_id for r in kept.collect()) == expected
    assert find_copies(no_docs).count() == 0


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    links = [
        (a, b)
        for a, b in combinations(texts, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return sorted((i, len(sets[i]), label[i], label[i] == i) for i in texts)


def test_near_copies(spark, docs, no_docs):
    # Made-up chains: each text changes some more words of the one before.
    base = [f"w{i}" for i in range(200)]
    texts = dict(TEXTS)
    for step in range(12):
        base = base[: step * 15] + ["changed"] + base[step * 15 + 1 :]
        texts[100 + step] = " ".join(base)
        texts[200 + step] = " ".join(base[: 200 - 10 * step])
    rows = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id bigint, text string")
    assert sorted(tuple(r) for r in find_near_copies(rows).collect()) == groups(texts)
    assert find_near_copies(no_docs).count() == 0


def test_dropping_near_copies_keeps_columns(docs):
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, _, keep in groups(TEXTS) if keep]


def test_dropping_near_copies_with_null_and_repeated_ids(spark):
    # Made-up texts: those of one letter are near copies, others have nothing in common.
    def text(letter, last=""):
        return " ".join(f"{letter}{i}" for i in range(60)) + last

    rows = [
        (1, text("a")),
        (None, text("a", " end")),
        (None, text("b")),
        (2, text("a", " other end")),
        (2, text("c")),
        (None, text("d")),
        (None, text("d", " end")),
        (None, text("d").upper()),
        (3, text("e")),
        (3, text("e", " end")),
        (4, text("f")),
        (4, text("f")),
        (None, " "),
        (None, " "),
        (None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [(r.doc_id, (r.text or "").strip()[:1].lower()) for r in drop_near_copies(docs).collect()]
    expected = [(1, "a"), (None, "b"), (2, "c"), (None, "d"), (3, "e"), (4, "f")] + [(None, "")] * 3
    assert sorted(kept, key=str) == sorted(expected, key=str)
    found = find_near_copies(docs).filter("kept AND n_shingles > 0")
    assert found.count() == 7  # both rows of document 4


def test_similarity_estimate():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    for shared in (200, 800, 1000):
        sets = [np.unique(pool[:1000]), np.unique(pool[1000 - shared : 2000 - shared])]
        left, right = near_dedup.sketch(sets)
        sizes = np.array([1000.0])
        found = near_dedup.estimate_similarity(left[None], right[None], sizes, sizes)[0]
        assert abs(found - shared / (2000 - shared)) < 0.16


def test_repeated_lines(docs, no_docs):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(docs).collect()}
    lines = {i: (t or "").split("\n") for i, t in TEXTS.items()}
    for i, own in lines.items():
        left = []
        for line in own:
            holders = [j for j, other in lines.items() if line_key(line) in map(line_key, other)]
            if len(line_key(line)) < 20 or len(holders) < 3 or max(holders) == i:
                left.append(line)
        assert got[i] == (len(own), len(own) - len(left), "\n".join(left))
    assert got[14][1] == 2
    assert drop_repeated_lines(no_docs).count() == 0
