"""Encoding by backtracking against the SentencePiece library, on made-up texts."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import documents, odd_rows
from tripstack.llm import tokens
from tripstack.llm.sentence_pieces import PieceEncoder, encode_and_decode

PARTS = [
    *"abeths1é梦.,\n\0", " ", "  ", "    ", "ing", "tion", "aaaa", "zz", "the", "00", "ß", "▁", "<s>", "</s>", "\U0001f600", "．", "é",
]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_random_texts_get_the_library_s_ids(model, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 20_000)  # so that the cache starts anew in between
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 60))) for _ in range(6000)] + ["a" * 5000, " " * 3000, "ab" * 3000]
    encoder, library = PieceEncoder(model), SentencePieceProcessor(model_file=model)
    for at in range(0, len(texts), 1500):
        some = texts[at : at + 1500]
        ids, bounds = encoder.encode(pa.array(some))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == library.encode(some)


def test_documents_come_back(spark, model):
    rows, library = odd_rows(), SentencePieceProcessor(model_file=model)
    got = encode_and_decode(documents(spark, rows), model).collect()
    want = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), library.decode(ids)))
    found = [(r.doc_id, r.n_tokens, hashlib.sha256(r.ids).hexdigest(), r.decoded) for r in got]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_no_documents(spark, model):
    assert encode_and_decode(documents(spark, []), model).collect() == []
