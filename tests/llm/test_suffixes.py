"""Shared byte strings against a plain table of all strings."""

from __future__ import annotations

import random

from sheetlake.llm import suffixes
from sheetlake.llm.suffixes import remove_shared_bytes


def plain_removal(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    texts = {i: (t or "").encode() for i, t in rows}
    least: dict[bytes, int] = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - length + 1):
            least.setdefault(texts[i][p:p + length], i)
    out = {}
    for i, text in texts.items():
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if least[text[p:p + length]] < i:
                gone[p:p + length] = b"\1" * length
        spans = bytes(gone).replace(b"\0", b" ").split()
        out[i] = (len(text), sum(gone), len(spans), bytes(b for b, g in zip(text, gone) if not g))
    return out


def random_rows(seed: int) -> list[tuple[int, str | None]]:
    """Texts invented for the test: random letters with shared stretches, some periodic."""
    rng = random.Random(seed)
    shared = ["".join(rng.choice("ab éx") for _ in range(rng.randint(30, 200))) for _ in range(5)] + ["na" * 90, "\0" * 70]
    rows = []
    for i in range(100):
        parts = [rng.choice(shared)[rng.randint(0, 20):] if rng.random() < 0.6 else "".join(rng.choice("abcdefg ") for _ in range(rng.randint(0, 90))) for _ in range(rng.randint(0, 4))]
        rows.append((i, "".join(parts)))
    return rows + [(200, ""), (201, None), (202, "é" * 49), (203, "xy" * 3000), (204, "xy" * 200)]


def check(spark) -> None:
    rows = random_rows(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in remove_shared_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()}
    assert got == plain_removal(rows, 50)


def test_removal_equals_plain_removal(spark):
    check(spark)


def test_several_suffix_arrays_merge_to_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "ARRAY_BYTES", 300)
    check(spark)


def test_repeated_rows_and_missing_ids(spark):
    text = "".join(chr(97 + i * i % 26) for i in range(80))
    df = spark.createDataFrame([(1, text, "a"), (1, text, "b"), (3, text, None), (None, text, "c"), (None, None, "d")],
                               "doc_id long, text string, keys string")
    got = sorted((r.doc_id or 99, r.n_bytes, r.n_removed) for r in remove_shared_bytes(df).collect())
    assert got == [(1, 80, 0), (1, 80, 0), (3, 80, 80), (99, 0, 0), (99, 80, 80)]
    assert remove_shared_bytes(df.limit(0)).count() == 0
