"""BPE ids against the plain tokenizer, and the exact round trip of the bytes."""

from __future__ import annotations

import os

import tiktoken

from sheetlake.llm.bpe import RANK_FILE, SPLIT_PATTERN, encode_texts, pieces, read_ranks, with_digests

TEXTS = ["Hello world's   end", "", None, "a  b\n\n c\t", "é ß 漢字 😀 <|endoftext|>", "x" * 3000, "It's 12 o'clock. " * 9000, " \n", "\0\x1f a"]


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def test_ids_and_round_trip(spark):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file()), special_tokens={})
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "kept")]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = encode_texts(df, rank_file()).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.token_ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert with_digests(encode_texts(df, rank_file())).columns == ["doc_id", "text", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert encode_texts(df.limit(0), rank_file()).count() == 0


def test_pieces_join_to_the_text():
    text = "one two  three\n four " * 50
    parts = list(pieces(text, 40))
    assert "".join(parts) == text and len(parts) > 10
    assert all(p.startswith(" ") for p in parts[1:])
