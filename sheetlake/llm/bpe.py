"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

#: No match of the split pattern spans a space after a letter or digit, so a text may be cut before it.
SAFE_CUT = re.compile(r"(?<=[0-9A-Za-z]) ")
PIECE_CHARS = 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """A long text in parts of at least ``size`` characters that encode as they do together."""
    begin = 0
    while len(text) - begin > size and (cut := SAFE_CUT.search(text, begin + size)):
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded`` (the bytes that the ids stand for).

    Special tokens are ordinary text. A null text has no ids and decodes to no
    bytes. New columns replace columns of their names; row order and all other
    columns stay. The rank file is read on the driver and sent to the tasks; its
    size is that of the vocabulary.
    """
    docs = docs.drop("token_ids", "decoded")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        tokens = {rank: token for token, rank in ranks.value.items()}
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                ids, sizes, decoded = [], [0], []
                for text in batch.column(text_col).to_pylist():
                    own = [i for part in pieces(text or "") for i in encoding.encode_ordinary(part)]
                    decoded.append(b"".join([tokens[i] for i in own]))
                    ids.append(np.array(own, np.int32))
                    sizes.append(sizes[-1] + len(own))
                lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(decoded, pa.binary())],
                                                 names=[*batch.schema.names, "token_ids", "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(encode, f"{schema}, token_ids array<int>, decoded binary")


def with_digests(encoded: DataFrame) -> DataFrame:
    """Token counts and digests in place of the ids and bytes themselves."""
    return encoded.select(*[c for c in encoded.columns if c not in ("token_ids", "decoded")],
                          F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_digests(encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))).drop("text")
