"""Text statistics, decision lists and secret spans against plain versions. All texts and secrets are made up."""

import random
import re
from itertools import groupby

import numpy as np

from tests.llm.corpora import documents, odd_rows
from tripstack.llm import quality_rules, secret_scan
from tripstack.llm.quality_rules import Rule


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [ln for ln in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", ln)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(5)
    pieces = ["a", "bb", "é", "#", "$%", "\n", "\n", " ", " ", "\t", "\r\n", "\x0b", "\U0001f600", "\x85", "\xa0", "<b>", "a b a b a"]
    rows = [(100 + i, "".join(rng.choices(pieces, k=rng.randint(0, 60))), "en") for i in range(400)]
    rows += [r for r in odd_rows() if len(r[1] or "") < 10_000]
    got = quality_rules.text_statistics(documents(spark, rows)).collect()
    plain = [(i, *plain_statistics(text)) for i, text, _ in rows]
    assert sorted(((r.doc_id, *[r[c] for c in quality_rules.COUNTS[:5]]) for r in got), key=str) == sorted(plain, key=str)


def verdicts(rules, x):
    out = np.ones(len(x["a"]), dtype=bool)
    for rule in reversed(rules):
        out[quality_rules._covers(rule.conditions, x)] = rule.keep
    return out


def test_a_rule_that_keeps_can_come_before_rules_that_reject():
    rng = np.random.default_rng(3)
    x = {"a": rng.random(6000), "b": rng.random(6000)}
    good = (x["a"] <= 0.3) | (x["b"] > 0.4) & (x["b"] <= 0.6)
    rules = quality_rules.learn_rules(x, good)
    assert (verdicts(rules, x) == good).mean() > 0.95
    assert {r.keep for r in rules} == {True, False} and not rules[-1].keep
    assert (verdicts(rules[::-1], x) == good).mean() < (verdicts(rules, x) == good).mean()
    assert quality_rules.learn_rules(x, np.ones(6000, dtype=bool)) == []


def test_rules_as_an_expression_apply_in_order(spark):
    low = quality_rules.Condition("id", False, 5.0)
    rules = [Rule((low, quality_rules.Condition("id", True, 3.0)), True), Rule((low,), False)]
    got = spark.range(8).withColumn("kept", quality_rules.as_expression(rules)).collect()
    assert [r.id for r in got if r.kept] == [4, 5, 6, 7]


def plain_assignments(text):
    """Try every position in turn, one character after the other."""
    names = ("password", "passwd", "secret", "token", "api_key", "apikey")
    at = 0
    while at < len(text):
        name = next((n for n in names if text[at : at + len(n)].translate(LOWER) == n), None)
        end = at + len(name or "")

        def skip(chars, most):
            nonlocal end
            first = end
            while end < len(text) and end - first < most and text[end] in chars:
                end += 1
            return end - first

        if name:
            skip("\"'", 1), skip(" ", len(text))
            if skip(":=", 1):
                skip(" ", len(text)), skip("\"'", 1)
                if size := skip(VALUE, len(text)):
                    if size >= 8:
                        yield at, "assign", end
                    at = end
                    continue
        at += 1


LOWER = {c: c + 32 for c in range(65, 91)}
VALUE = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"


def plain_runs(text, kind, chars, least):
    for inside, run in groupby(enumerate(text), lambda c: c[1] in chars):
        run = list(run)
        if inside and len(run) >= least:
            yield run[0][0], kind, run[-1][0] + 1


def plain_access(text):
    for start, _, end in plain_runs(text, "", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 1):
        key = text.find("AKIA", start, end)
        if key >= 0 and end - key >= 16:
            yield key, "access", end


def test_base_spans_equal_a_plain_search():
    rng = random.Random(11)
    pieces = ["password", "PASSWD", "Secret", "token", "api_key", "apiKey", "toKen", "=", ":", " ", " ", '"', "'", "\n", "é", "x7", "Ab0+/_.-",
              "AKIA", "AKIA", "QWERTY012345", "deadbeef", "0123456789abcdef" * 2, "F", "g"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        got = [(s["start"], secret_scan.KINDS[s["order"]], s["end"]) for s in secret_scan.find_secrets(text, 1)]
        hexes = plain_runs(text, "hex", "0123456789abcdef", 32)
        plain = [*plain_assignments(text), *plain_access(text), *hexes]
        assert sorted(got) == sorted(plain), text
        found += len(got)
    assert found > 5000
