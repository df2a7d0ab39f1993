"""Phrase scores against a count of all phrases, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import documents, odd_rows, spoken
from tripstack.llm import collocations
from tripstack.session import new_workspace

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, min_count: int, best: int) -> set:
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, count in f.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = set()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                inside |= {p[i : i + k] for i in range(len(p) - k + 1) if a >= count[p[i : i + k]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:best], 1):
            out.add((lang, rank, p.decode(), -a, left, right, n[lang], -s))
    return out


@pytest.mark.parametrize(("tile", "group_bytes", "best"), [(1024, 24 << 20, 2000), (4, 3000, 50)])
def test_phrases_equal_a_full_count(spark, monkeypatch, tile, group_bytes, best):
    monkeypatch.setattr(collocations, "TILE", tile)
    words = ["the", "The", "of", "in", "new york", "for the first time", "é", "-", "a b a b", *(f"w{i}" for i in range(60))]
    rows = spoken(2, 600, words) + odd_rows() + odd_rows()
    want = brute_force(rows, 8, best)
    got = collocations.phrase_scores(documents(spark, rows), new_workspace(spark, "test"), 8, best, group_bytes).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r.phrase.count(" ") == 4 for r in got)


def test_pairs_counted_by_tiles(monkeypatch):
    monkeypatch.setattr(collocations, "TILE", 4)
    rng = random.Random(4)
    left, right = (np.array([min(int(rng.expovariate(0.2)), 300) for _ in range(5000)], np.uint32) for _ in range(2))
    codes, counts = collocations.count_pairs(left, right)
    assert dict(zip(codes.tolist(), counts.tolist(), strict=True)) == Counter((int(a) << 32) | int(b) for a, b in zip(left, right, strict=True))


def test_no_documents(spark):
    assert collocations.phrase_scores(documents(spark, []), new_workspace(spark, "test")).collect() == []
