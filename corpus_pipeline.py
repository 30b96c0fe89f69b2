"""From raw documents to token ids: the stages of a training-data pipeline.

Each stage takes the session, the rows that the stage before it kept, and the
folder of tables; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.llm.bpe import RANK_FILE, encode_texts, with_digests
from sheetlake.llm.mixing import repeat_to_mix
from sheetlake.llm.overlaps import similar_groups
from sheetlake.llm.passages import remove_repeats
from sheetlake.llm.toxicity import REJECT_FROM, fit_toxicity, held_out, score_toxicity
from sheetlake.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; empty and null texts are scored like others."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return score_toxicity(docs, fit_toxicity(docs, labels)).where(F.col("toxicity") < REJECT_FROM).select(COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id.

    Of repeated rows one stays. Rows without an id go if their group has a row with
    one; otherwise one of them stays. Documents without words, empty and null ones
    too, are like no other and stay, apart from repeated rows.
    """
    mark = F.coalesce(F.xxhash64("text"), F.lit(0))
    keyed = docs.select(*COLUMNS, F.coalesce("doc_id", F.lit(1 << 62) + F.shiftrightunsigned(mark, 2)).alias("key"), mark.alias("mark"))
    kept = similar_groups(keyed, "key").where("component_id = doc_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key", "mark"]).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 20-word passages that an earlier one holds; those left without words go.

    A document that repeats nothing keeps its text as it is, white space included.
    """
    cut = remove_repeats(docs.select(COLUMNS).withColumn("whole", F.col("text")))
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("whole"))
    return cut.where("n_removed = 0 or n_removed < n_words").withColumn("text", text).withColumn(
        "n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source, null being one, comes near its target; those without words go."""
    return repeat_to_mix(docs.select(COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with their count and digests; null texts count as empty."""
    encoded = encode_texts(docs.select("doc_id", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return with_digests(encoded.withColumn("ids", F.col("token_ids"))).drop("text").withColumnRenamed("ids", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each returns is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
