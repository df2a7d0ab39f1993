"""Spelling groups against a comparison of every two words, on made-up texts."""

import random
import re
import zlib
from collections import Counter

import pytest

from tests.llm.corpora import documents, odd_rows, spoken
from tripstack.llm.spelling_variants import spelling_groups
from tripstack.session import new_workspace

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def misspelt(word: str, rng: random.Random) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abéÿ")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def make_words() -> list[str]:
    rng = random.Random(8)
    stems = ["".join(rng.choice("abcdéÀB") for _ in range(rng.randint(6, 12))) for _ in range(40)]
    return stems + [misspelt(w, rng) for w in stems for _ in range(6)]


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(rows, damage: int, min_count: int) -> set:
    count = Counter()
    for doc_id, text, _ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % damage == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            count[word] += 1
    n = {w: c for w, c in count.items() if c >= min_count and len(w) >= 6}
    forms, out = {}, set()
    for w in n:
        others = sorted((x for x in n if near(w, x)), key=lambda x: (-n[x], x))
        forms[w] = others[0] if others and n[others[0]] >= 5 * n[w] else None, len(others)
    for w, (form, others) in forms.items():
        root = w
        while forms[root][0]:
            root = forms[root][0]
        out.add((w, form, root, n[w], others, n.get(form)))
    return out


@pytest.mark.parametrize(("damage", "group_words"), [(199, 4096), (3, 5)])
def test_groups_equal_a_comparison_of_all_pairs(spark, damage, group_words):
    rows = spoken(1, 400, make_words()) + odd_rows() + odd_rows() + odd_rows()
    rows.append((9, "treetop " * 80 + "treetap " * 15 + "treatap " * 3, "en"))  # the last leads to the first in two steps
    want = brute_force(rows, damage, 3)
    got = spelling_groups(documents(spark, rows), new_workspace(spark, "test"), damage, 3, group_words).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert sum(r.form is not None for r in got) > 20 and (damage == 3 or any(r.root != r.form for r in got if r.form))


def test_no_documents(spark):
    assert spelling_groups(documents(spark, []), new_workspace(spark, "test")).collect() == []
