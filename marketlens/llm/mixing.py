"""Mix sources to target weights by pivotal rounding of copy counts.

Every source gets a target number of words, hence each of its documents a
fractional number of copies.  Fractions are rounded in pairs: one document of
the pair takes over as much of the other's fraction as fits, at random but
without changing the expected copies, until one of the two is whole; the other
goes on to the next pair.  Blocks of documents are folded this way in
parallel, their leftovers in fewer blocks, and so on up a tree.  The last
block of a source then makes up for the words by which the pairs missed its
target, since documents of a pair differ in length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.texts import read, written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most: float) -> DataFrame:
    """Target words per source: ``share`` of all words, dealt by weight.

    ``sizes`` has a row per source (``source``, ``source_size``).  Sources in
    code-point order, NULL last, take the weights in turn.  No target exceeds
    ``most`` times its source; what is cut off goes to the others by weight.
    In the order of (limit / weight) the limited sources come first, so running
    sums settle all targets at once.
    """
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    before = Window.orderBy("_ratio", "_s").rowsBetween(Window.unboundedPreceding, -1)
    dealt = (sizes.withColumn("_s", turn)
             .withColumn("_w", F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                                            (F.col("_s") % len(weights) + 1).cast("int")))
             .withColumn("_limit", most * F.col("source_size"))
             .withColumn("_ratio", F.col("_limit") / F.col("_w"))
             .withColumn("_all", share * F.sum("source_size").over(everything))
             .withColumn("_all_w", F.sum("_w").over(everything)))
    level = ((F.col("_all") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / (F.col("_all_w") - F.coalesce(F.sum("_w").over(before), F.lit(0.0))))
    limited = dealt.withColumn("_limited", F.col("_ratio") <= level)
    cut = lambda c: F.sum(F.when(F.col("_limited"), F.col(c)).otherwise(0.0)).over(everything)
    rest = (F.col("_all") - cut("_limit")) / (F.col("_all_w") - cut("_w"))
    return limited.select("source", "_s", "source_size", F.when(
        F.col("_limited"), F.col("_limit")).otherwise(rest * F.col("_w")).alias("target"))


def _uniform(*of: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / float(2**53)


def _pair(state: Column, x: Column) -> Column:
    """Round one of the carried document and ``x``; carry the other."""
    c = state["carry"]
    total = c["p"] + x["p"]
    below = total <= 1
    chance = _uniform(c["key"], x["key"])
    x_goes_on = F.when(below, chance * total < x["p"]).otherwise(chance * (2 - total) < 1 - x["p"])
    pick = lambda first, second: [F.when(x_goes_on, first[f]).otherwise(second[f]).alias(f)
                                  for f in ("size", "key", "doc_id", "copies")]
    return F.struct(
        F.struct(*pick(x, c), F.when(below, total).otherwise(total - 1).alias("p")).alias("carry"),
        F.concat(state["done"], F.array(F.struct(
            *pick(c, x), F.when(below, 0.0).otherwise(1.0).alias("p")))).alias("done"))


def _make_up(state: Column, x: Column) -> Column:
    """Round ``x`` the other way if that brings the source nearer to its target."""
    other = state["off"] + F.when(x["p"] == 1, -x["size"]).otherwise(x["size"])
    better = F.abs(other) < F.abs(state["off"])
    return F.struct(
        F.when(better, other).otherwise(state["off"]).alias("off"),
        F.concat(state["done"], F.array(F.struct(
            x["size"].alias("size"), x["key"].alias("key"), x["doc_id"].alias("doc_id"),
            x["copies"].alias("copies"),
            F.when(better, 1 - x["p"]).otherwise(x["p"]).alias("p")))).alias("done"))


def round_copies(items: DataFrame, targets: DataFrame, largest: int) -> DataFrame:
    """Whole ``copies`` for items with a fraction ``p``; ``largest``: items of the largest source.

    A block holds about ``BLOCK`` items whatever the source's size, larger
    documents first, so the documents of a pair are of nearly equal length.
    """
    fields = ["size", "key", "doc_id", "copies", "p"]
    in_order = F.sort_array(F.collect_list(F.struct(*fields)), asc=False).alias("_items")
    blocks, level, settled = largest, 0, []
    while True:
        blocks = math.ceil(blocks / BLOCK)
        folded = (items.groupBy("_s", F.pmod(F.xxhash64("key", F.lit(level)), F.lit(blocks)).alias("_block"))
                  .agg(in_order)
                  .select("_s", F.aggregate(
                      F.slice("_items", 2, F.greatest(F.size("_items") - 1, F.lit(0))),
                      F.struct(F.col("_items")[0].alias("carry"),
                               F.slice("_items", 1, 0).alias("done")), _pair).alias("_f")))
        folded = written(folded.select("_s", F.explode(F.concat(
            F.array(F.struct(F.lit(True).alias("open"), F.col("_f.carry").alias("item"))),
            F.transform("_f.done", lambda d: F.struct(F.lit(False).alias("open"), d.alias("item")))))
            .alias("_e")).select("_s", "_e.open", "_e.item.*"), "mix-level")
        if blocks == 1:
            break
        settled.append(folded.where("NOT open").drop("open"))
        items, level = folded.where("open").drop("open"), level + 1
    last = folded.withColumn("p", F.when(
        F.col("open"), (_uniform(F.col("key")) < F.col("p")).cast("double")).otherwise(F.col("p"))).drop("open")
    done = last
    for rows in settled:
        done = done.unionByName(rows)
    off = (done.groupBy("_s").agg(F.sum((F.col("copies") + F.col("p")) * F.col("size")).alias("_taken"))
           .join(targets, "_s").select("_s", (F.col("_taken") - F.col("target")).alias("_off")))
    start = F.struct(F.col("_off").alias("off"), F.slice("_items", 1, 0).alias("done"))
    done = (last.groupBy("_s").agg(in_order).join(off, "_s")
            .select("_s", F.explode(F.aggregate("_items", start, _make_up)["done"]).alias("_e"))
            .select("_s", "_e.*"))
    for rows in settled:
        done = done.unionByName(rows)
    return done.select("_s", "size", "key", "doc_id", (F.col("copies") + F.col("p").cast("int")).alias("copies"))


def mix_sources(docs: DataFrame, *, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, doc_id: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """How often the mix takes each document; one row per document.

    Returns ``doc_id``, ``size`` (words; NULL text: 0), ``source``,
    ``source_size``, its ``target``, ``copies`` and ``key``, a hash of id and text.  Decisions depend only on
    ids and texts, so reruns agree.  Documents without words are taken as often
    as the whole part of their source's rate.  Other columns are not read.
    """
    docs = written(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(doc_id), F.col(text)).alias("key")), "mix-sizes")
    per_source = written(docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_n")), "mix-sources")
    targets = written(source_targets(per_source.drop("_n"), weights, share, most), "mix-targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))  # a source may have no words
    rated = (docs.join(targets.withColumnRenamed("source", "_source"),
                       F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("copies", F.floor(rate).cast("int")).withColumn("p", rate - F.floor(rate))
             .select("_s", "size", "key", "doc_id", "copies", "p"))
    settled = (F.col("p") == 0) | (F.col("size") == 0)
    largest = per_source.agg(F.max("_n")).first()[0] or 1
    mixed = (round_copies(rated.where(~settled), targets, largest)
             .unionByName(rated.where(settled).drop("p")))
    return mixed.join(targets, "_s").drop("_s")


def take_mix(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mixed corpus itself: every row as often as ``mix_sources`` takes it.

    Rows that repeat an id and its text are taken as often as the first of them.
    """
    copies = (mix_sources(docs, doc_id=doc_id, text=text, **options)
              .groupBy("key").agg(F.max("copies").alias("copies")).where("copies > 0"))
    rows = docs.select(F.xxhash64(doc_id, text).alias("key"), F.struct(*docs.columns).alias("row"))
    return (rows.join(copies, "key").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn and share 150% of all words."""
    return mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
