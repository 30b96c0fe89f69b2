"""Licence phrases against plain word lists, and notices found by their rare words."""

from __future__ import annotations

import math
import re

from sheetlake.llm.licences import KEY_WORDS, PHRASES, TEMPLATES, rare_words, scan_licences

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

TEXTS = ["Licensed under CC BY-NC 4.0.", "All rights, reserved!\nall RIGHTS reserved", "xcc by cc byx", "Cc\x00By é cc. by", "", None,
         "Released under the MIT License.", "The mit of license", "GNU General Public License v3 " * 3, "é general public license",
         "w " * 4000 + "This work is licensed under the GNU General Public License, version 3.", "Licensed under the Apache License, Version 2.0.",
         "general public licenses", "K all rights reserved"]


def plain_places(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    places = [(i, label) for label, p in PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    return (len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
            ",".join(sorted({label for _, label in places})))


def test_base_phrases_equal_plain_places(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] * 2
    out = scan_licences(spark.createDataFrame(rows, "doc_id long, text string, labels string"))
    got = out.collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_places(r.text), r.text
        assert 0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    labels = {r.doc_id: r.labels for r in got}
    assert labels[0] == "cc-by,cc-by-nc" and labels[6] == "mit" and labels[7] == "" and labels[11] == "apache"
    assert labels[10] == "gnu-gpl,gpl"
    assert scan_licences(out.select("doc_id", "text").limit(0)).count() == 0


def test_words_are_rare_by_all_texts(spark):
    """Words that are common outside of notices don't take the place of a notice's own; the texts are made up for the test."""
    texts = ["filed under the version 2 0"] * 40 + ["see the apache license"] * 6
    weights = rare_words(spark.createDataFrame([(t,) for t in texts + [None]], "text string"))
    assert abs(weights["version"] - math.log(48 / 40.5)) < 1e-12 and abs(weights["apache"] - math.log(48 / 6.5)) < 1e-12
    out = scan_licences(spark.createDataFrame([(t,) for t in texts], "text string")).where("text like '%apache%'").collect()
    assert [r.labels for r in out] == ["apache"] * 6


def test_every_key_phrase_passes_the_cheap_test():
    assert all(any(k in key for k in KEY_WORDS) or key.startswith("cc by") for _, key in TEMPLATES.values())


def test_every_notice_is_found_in_its_own_wording(spark):
    rows = [(label, f"Intro. {wording.capitalize()}, and so on") for label, (wording, _) in TEMPLATES.items()]
    got = {r.name: r for r in scan_licences(spark.createDataFrame(rows, "name string, text string")).collect()}
    assert all(name in r.labels.split(",") and r.score > 0.99 for name, r in got.items())
    assert got["zlib"].labels == "zlib" and got["bsl"].labels == "bsl" and got["gnu-notice"].labels == "gnu-gpl,gnu-notice,gpl"


def test_columns_named_like_helpers_stay(spark):
    df = spark.createDataFrame([("under the MIT license", 1, 2, "x")], "text string, __words int, __PLACES int, __notices string")
    row = scan_licences(df).first()
    assert row[:4] == ("under the MIT license", 1, 2, "x") and row.labels == "mit"
