"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give r times its words takes each document floor(r) times,
and once more with the probability that is left. Pivotal rounding settles those
extra copies in pairs: probability moves between two documents, weighted by
their sizes, until one of them is certain, so the words taken stay in balance
at every step. Blocks of documents are settled side by side, each leaving at
most one open document; the open ones form the next, smaller level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sheetlake.session import materialize

#: Words are runs of anything but space and the controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 64
MOST_COPIES = 3
OPEN = "struct<id:bigint,size:bigint,copies:bigint,p:double>"


def targets(sizes: DataFrame, weight: Column | None = None) -> DataFrame:
    """Each source's size and target, from rows of (source, size).

    All sources share the sum of sizes by weight (1, 2, 3, repeating, by name,
    null last). None exceeds three times its own size; what it can't take goes to
    the others by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = per_source.withColumn("weight", weight if weight is not None else (F.row_number().over(named) - 1) % 3 + 1)
    capped = weighted.withColumn("cap", MOST_COPIES * F.col("source_size"))
    # sources fill up in the order of cap / weight; the first that stays below its cap fixes the share of a unit of weight
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = capped.withColumn("unit", left / heavy)
    fits = F.when(F.col("unit") * F.col("weight") <= F.col("cap"), F.col("unit"))
    unit = F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("cap").cast("double"), F.coalesce(unit * F.col("weight"), F.col("cap").cast("double")))
    return shared.withColumn("target", target).select("source", "source_size", "n_rows", "target")


def _settled(rows: Column, seed: Column) -> Column:
    """Pivotal rounding of an array of open documents: (settled documents, the one still open)."""
    def step(state: Column, row: Column) -> Column:
        a, b = state["open"], row
        p, q = a["p"], b["p"]
        size_a, size_b = F.greatest(a["size"], F.lit(1)).cast("double"), F.greatest(b["size"], F.lit(1)).cast("double")
        # words that can move from b to a, and from a to b, until one of the two is certain
        up = F.least((1 - p) * size_a, q * size_b)
        down = F.least(p * size_a, (1 - q) * size_b)
        draw = (F.pmod(F.xxhash64(a["id"], a["size"], b["id"], b["size"], seed), F.lit(1 << 30)) + 0.5) / float(1 << 30)
        rises = draw * (up + down) < down
        new_p = F.when(rises, p + up / size_a).otherwise(p - down / size_a)
        new_q = F.when(rises, q - up / size_b).otherwise(q + down / size_b)
        a_done = F.when(rises, (1 - p) * size_a <= q * size_b).otherwise(p * size_a <= (1 - q) * size_b)
        as_row = lambda x, prob: F.struct(x["id"].alias("id"), x["size"].alias("size"), x["copies"].alias("copies"), prob.alias("p"))
        done = F.when(a_done, as_row(a, F.round(new_p))).otherwise(as_row(b, F.round(new_q)))
        still = F.when(a_done, as_row(b, new_q)).otherwise(as_row(a, new_p))
        return F.when(a.isNull(), F.struct(state["done"].alias("done"), row.alias("open"))) \
                .otherwise(F.struct(F.array_append(state["done"], done).alias("done"), still.alias("open")))

    start = F.struct(F.array().cast(f"array<{OPEN}>").alias("done"), F.lit(None).cast(OPEN).alias("open"))
    return F.aggregate(rows, start, step)


def mix_copies(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of (id, source, size).

    Returns id, source, size, source_size, target and copies, at most three a
    row. Draws depend on ids, sizes and the seed alone, so reruns agree. A
    source's words taken differ from its target by less than one document.
    Rows without a source form one of their own; repeated rows each take part.
    """
    spark = sizes.sparkSession
    sizes = materialize(sizes.select(F.col("id").cast("long"), "source", F.col("size").cast("long")), "mix-sizes")
    sources = materialize(targets(sizes), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(rate + 1e-12)
    rows = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        sizes["source"], F.col("n_rows"),
        F.struct("id", "size", whole.cast("long").alias("copies"), F.greatest(rate - whole, F.lit(0.0)).alias("p")).alias("row"))
    settled, level = None, 0
    most = sources.agg(F.max("n_rows")).first()[0] or 0
    while most > 0:
        blocks = F.greatest(F.ceil(F.col("n_rows") / BLOCK), F.lit(1))
        spread = F.pmod(F.xxhash64("row.id", "row.size", F.lit(seed + level)), blocks)
        grouped = rows.groupBy("source", "n_rows", spread.alias("block")).agg(F.array_sort(F.collect_list("row")).alias("rows"))
        done = materialize(grouped.select("source", blocks.alias("n_rows"), _settled(F.col("rows"), F.lit(seed + level)).alias("state")), "mix-level")
        part = done.select("source", F.inline("state.done"))
        last = most <= BLOCK
        if last:  # one open document a source is left; a draw settles it
            draw = (F.pmod(F.xxhash64("state.open.id", "state.open.size", F.lit(~seed)), F.lit(1 << 30)) + 0.5) / float(1 << 30)
            part = part.unionByName(done.where("state.open is not null").select(
                "source", "state.open.id", "state.open.size", "state.open.copies", (draw < F.col("state.open.p")).cast("double").alias("p")))
        settled = part if settled is None else settled.unionByName(part)
        if last:
            break
        rows = done.where("state.open is not null").select("source", "n_rows", F.col("state.open").alias("row"))
        most, level = -(-most // BLOCK), level + 1
    if settled is None:
        settled = spark.createDataFrame([], "source string, id long, size long, copies long, p double")
    return settled.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target", (F.col("copies") + F.col("p").cast("long")).alias("copies"))


def word_count(text: str = "text") -> Column:
    """The number of words of a text; none for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def repeat_to_mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as the mix takes it: rows repeat, or go.

    Needs doc_id, source and text; all columns stay. Rows that share an id,
    source and size share their copies out in the order of their texts.
    """
    sized = docs.withColumn("__size", word_count())
    taken = mix_copies(sized.select(F.col("doc_id").alias("id"), "source", F.col("__size").alias("size")), seed)
    key = ["id", "source", "size"]
    lists = taken.groupBy(*key).agg(F.sort_array(F.collect_list("copies")).alias("all"))
    nth = F.row_number().over(Window.partitionBy("doc_id", "source", "__size").orderBy("text"))
    joined = sized.withColumn("__nth", nth).join(
        lists, sized["doc_id"].eqNullSafe(lists["id"]) & sized["source"].eqNullSafe(lists["source"]) & (F.col("__size") == lists["size"]))
    return joined.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.get(lists["all"], F.col("__nth") - 1) + 1)).alias("__copy"),
                         F.get(lists["all"], F.col("__nth") - 1).alias("__copies")).where("__copy <= __copies").drop("__copy", "__copies")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix with source weights 1, 2, 3 takes from every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    taken = mix_copies(docs.select(F.col("doc_id").alias("id"), "source", word_count().alias("size")))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
