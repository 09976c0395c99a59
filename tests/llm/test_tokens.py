"""Token ids against the tokenizers' own libraries, and packed rows as an exact round trip."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import packing
from larder.llm.sentencepiece_codec import Encoder, decode, decode_documents, encode_documents, load_pieces

from .conftest import TEXTS

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def pieces():
    import sentencepiece

    table = load_pieces(PIECES)
    return table, Encoder(table), sentencepiece.SentencePieceProcessor(model_file=PIECES)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.sampled_from("aehinorst TH\n\t▁é日😀.,12"), max_size=60), min_size=1, max_size=5))
def test_pieces_agree_with_the_library(pieces, texts):
    table, encoder, library = pieces
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert decode(table, ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_documents_encode_and_decode(docs, no_docs):
    encoded = encode_documents(docs, PIECES)
    assert encoded.columns == [*docs.columns, "token_ids"]
    back = decode_documents(encoded, PIECES, text="back").collect()
    assert {r.doc_id: r.back for r in back} == {i: t or "" for i, t in TEXTS.items()}
    assert encode_documents(no_docs, PIECES).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=40))
def test_best_fit_takes_the_least_room(sizes):
    rows, left = [], []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = [room for room in left if room >= sizes[i]]
        if fitting:
            left[left.index(min(fitting))] -= sizes[i]
        else:
            left.append(12 - sizes[i])
    rows = packing.best_fit(np.array(sizes), 12)
    assert sorted(i for row in rows for i in row) == list(range(len(sizes)))
    assert sorted(12 - sum(sizes[i] for i in row) for row in rows) == sorted(left)


def test_packed_rows_hold_every_token_once(docs, no_docs):
    tokenizer = packing.TextTokenizer(packing.read_ranks(RANKS))
    parts = {}
    for row in packing.pack_documents(docs, RANKS, row_tokens=64).collect():
        ids = np.frombuffer(row.token_ids, "<u2")
        assert len(ids) == 64 and (ids[row.n_tokens :] == 50256).all()
        positions = packing.position_ids(row.position_resets, 64)
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.segment_ends, row.segment_ends[1:], strict=False):
            parts.setdefault(doc, {})[start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    whole = {doc: [i for _, own in sorted(found.items()) for i in own] for doc, found in parts.items()}
    for i, text in TEXTS.items():
        assert whole.get(i, []) == tokenizer._encoding.encode_ordinary(text or "")
    assert packing.pack_documents(no_docs, RANKS).count() == 0
