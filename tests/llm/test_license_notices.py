"""Every notice is found wherever it stands, and nothing else is, compared with a plain search; texts are made up."""

import random
import re

from tests.llm.corpora import documents, odd_rows
from tripstack.llm import license_scan


def words(text: str) -> str:
    return " ".join(re.findall("[^\\x00-/:-`{-\\x7f]+", text.lower()))


def test_notices_anywhere_in_a_text(spark):
    rng = random.Random(6)
    filler = "license under the terms of a version 2 0 mit gnu public this work source code is in and".split()
    known, rows = license_scan.notices(), odd_rows()
    for i, (_, notice) in enumerate(known):
        before, after = (" ".join(rng.choices(filler, k=rng.randint(0, 40))) for _ in range(2))
        rows += [(1000 + i, f"{before} / {notice} / {after}", "en"), (5000 + i, f"{after} {before}", "en")]
    rows += [
        (9001, "This project is licensed under the Apache License 2.0", "en"), (9002, "// SPDX-License-Identifier: MIT\nint x;", "en"),
        (9003, "It is licensed under the MIT license, see LICENSE.", "en"), (9004, "the license of MIT", "en"),
    ]
    got = {(r.doc_id, r.license) for r in license_scan.find_licenses(documents(spark, rows), known).collect()}
    want = {(i, name) for i, text, _ in rows for name, notice in known if f" {words(notice)} " in f" {words(text or '')} "}
    assert want <= got and {(9001, "Apache-2.0"), (9002, "MIT"), (9003, "MIT")} <= want
    assert {i for i, _ in got} == {i for i, _ in want}
