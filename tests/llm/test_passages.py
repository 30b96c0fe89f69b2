"""Repeated passages against a plain count of every window."""

from __future__ import annotations

import random
import re

from sheetlake.llm.passages import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_removal(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def random_rows(seed: int) -> list[tuple[int, str | None]]:
    """Texts invented for the test: random words, some with shared passages."""
    rng = random.Random(seed)
    shared = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(15, 60))] for _ in range(5)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(shared) if rng.random() < 0.5 else [rng.choice(["é", "x", "yy", "ß-1", "\xa0"]) + str(rng.randint(0, 99)) for _ in range(rng.randint(0, 40))]
        gap = rng.choice([" ", "  ", "\n", " \t"])
        rows.append((i, gap.join(words) + rng.choice(["", " ", "\n"])))
    return rows + [(200, ""), (201, None), (202, "one"), (203, "w " * 3000), (204, "  \n ")]


def test_removal_equals_plain_removal(spark):
    rows = random_rows(3)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(df).collect()}
    assert got == plain_removal(rows, 20)


def test_extra_and_clashing_columns_stay_usable(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(1, text, "a", 7), (2, text, None, 8), (None, "short", "b", None), (2, text, None, 8)],
                               "doc_id long, text string, shard string, n_words int")
    got = sorted((r.doc_id or 0, r.shard or "", r.n_words, r.n_removed) for r in remove_repeats(df).collect())
    assert got == [(0, "b", 1, 0), (1, "a", 30, 0), (2, "", 30, 30), (2, "", 30, 30)]


def test_empty_table_keeps_its_columns(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    out = remove_repeats(df)
    assert out.columns == ["doc_id", "text", "source", "n_words", "n_removed"]
    assert out.count() == 0
