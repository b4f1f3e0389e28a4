"""How searchers return and how they move from one search text to the next.

Texts are compared in lower case and without spaces around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketlens.operators.relational import top_k_per_group
from marketlens.operators.sequences import CHUNK, SEQ, with_sequence_key
from marketlens.plans.search import FINAL_SEARCH_LABELS_SQL, SEQUENCE_KEYS, hour_chunk, label_searches
from marketlens.sources.tables import read_table


def plain_text(query: str) -> Column:
    return F.trim(F.lower(query))


def cohort_retention(log: DataFrame, user: str = "userid", time: str = "ts") -> DataFrame:
    """Monthly cohorts of users by first activity, and how many of them are active in later months.

    A user's months are combined before the shuffle, so repeated rows and very
    active users cost one small set each.
    """
    months = log.groupBy(user).agg(F.collect_set(F.trunc(F.col(time).cast("date"), "month")).alias("_months"))
    active = (months.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
              .withColumn("months_later", F.months_between("_month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "months_later").agg(F.count(F.lit(1)).alias("active_users")))
    cohort = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_users", cohort).select(
        "cohort_month", "months_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retained_share"))


def monthly_search_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new searchers come back in later months."""
    return cohort_retention(read_table(spark, data_dir, "search_log"))


MONTHLY_SEARCH_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT userid, CAST(date_trunc('month', ts) AS DATE) AS month FROM search_log),
c AS (SELECT userid, min(month) AS cohort_month FROM m GROUP BY userid),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_users,
  count(*) AS active_users, count(*) / CAST(cohort_users AS DOUBLE) AS retained_share
FROM m JOIN c USING (userid) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_users
"""


def next_texts(labels: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` texts that most often follow each search text, from labelled searches.

    Only searches that were continued count, and only with another, non-empty text.
    """
    steps = (labels.where(F.col("is_final").isin(0, 2))
             .select(plain_text("query").alias("query"), plain_text("next_query").alias("next_query"))
             .where("query <> '' AND next_query <> '' AND query <> next_query"))
    counts = steps.groupBy("query", "next_query").agg(F.count(F.lit(1)).alias("times"))
    totals = counts.groupBy("query").agg(F.sum("times").alias("_all"))
    order = [F.desc("times"), F.col("next_query")]
    best = top_k_per_group(counts, ["query"], order, k)
    return best.join(totals, "query").select(
        "query", F.row_number().over(Window.partitionBy("query").orderBy(*order)).alias("rank"), "next_query", "times",
        (F.col("times") / F.col("_all")).alias("share"))


def next_query_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three follow-up searches to suggest for every search text."""
    return next_texts(label_searches(read_table(spark, data_dir, "search_log")))


NEXT_QUERY_SUGGESTIONS_SQL = f"""
WITH t AS (SELECT trim(lower(query), ' ') AS query, trim(lower(next_query), ' ') AS next_query
           FROM ({FINAL_SEARCH_LABELS_SQL}) WHERE is_final IN (0, 2)),
c AS (SELECT query, next_query, count(*) AS times FROM t
      WHERE query <> '' AND next_query <> '' AND query <> next_query GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY times DESC, next_query) AS rank,
        times / CAST(sum(times) OVER (PARTITION BY query) AS DOUBLE) AS share FROM c)
SELECT query, CAST(rank AS INTEGER) AS rank, next_query, times, share FROM r WHERE rank <= 3
"""


def common_paths(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most common paths of three successive search texts.

    Searches without text are left out, and a text repeated at once is one
    step.  Paths within an hour are found where its searches are sorted.  The
    others only need the first and last two steps of every hour, so no user's
    whole sequence is sorted in one task, and the log is shuffled once.
    """
    order, path = ["ts", "searchid"], ["first_query", "second_query", "third_query"]
    hour, sequence = Window.partitionBy(SEQ, CHUNK).orderBy(*order), Window.partitionBy(SEQ).orderBy(CHUNK, "_number")

    def steps(rows: DataFrame, along: WindowSpec) -> DataFrame:
        return (rows.withColumn("_before", F.lag("query").over(along)).withColumn("_left", F.lag(CHUNK).over(along))
                .where("NOT query <=> _before")
                .select(SEQ, CHUNK, F.row_number().over(along).alias("_number"), F.col("query").alias(path[0]),
                        *[F.lead("query", n).over(along).alias(path[n]) for n in (1, 2)],
                        # hours in which the first text was last and the third text first searched for
                        F.lead("_left").over(along).alias("_from"), F.lead(CHUNK, 2).over(along).alias("_to")))

    texts = log.select(*SEQUENCE_KEYS, *order, plain_text("query").alias("query")).where("query <> ''")
    within = steps(with_sequence_key(texts, SEQUENCE_KEYS, hour_chunk()).repartition(SEQ, CHUNK)
                   .dropDuplicates([SEQ, CHUNK, "searchid"]), hour)
    borders = within.where("_number <= 2 OR third_query IS NULL").select(SEQ, CHUNK, "_number", F.col(path[0]).alias("query"))
    across = steps(borders, sequence).where("_from < _to")
    top = (within.where("third_query IS NOT NULL").select(f"{SEQ}.userid", *path)
           .unionByName(across.select(f"{SEQ}.userid", *path))
           .groupBy(*path, "userid").agg(F.count(F.lit(1)).alias("_n"))
           .groupBy(*path).agg(F.sum("_n").alias("times"), F.count(F.lit(1)).alias("users"))
           .orderBy(F.desc("times"), *path).limit(k))
    return top.select(F.row_number().over(Window.orderBy(F.desc("times"), *path)).alias("rank"), *path, "times", "users")


def search_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most common ways in which searchers rephrase and move on."""
    return common_paths(read_table(spark, data_dir, "search_log"))


SEARCH_PATHS_SQL = """
WITH d AS (SELECT DISTINCT ON (searchid) * REPLACE (trim(lower(query), ' ') AS query) FROM search_log),
p AS (SELECT *, lag(query) OVER w AS before FROM d WHERE query <> ''
      WINDOW w AS (PARTITION BY year, month, day, userid, devicetype, deviceid ORDER BY ts, searchid)),
s AS (SELECT userid, query AS first_query, lead(query) OVER w AS second_query, lead(query, 2) OVER w AS third_query
      FROM p WHERE query IS DISTINCT FROM before
      WINDOW w AS (PARTITION BY year, month, day, userid, devicetype, deviceid ORDER BY ts, searchid)),
c AS (SELECT first_query, second_query, third_query, count(*) AS times, count(DISTINCT userid) AS users
      FROM s WHERE third_query IS NOT NULL GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY times DESC, first_query, second_query, third_query) AS INTEGER) AS rank, *
FROM c ORDER BY rank LIMIT 100
"""


def words_of(text: str) -> Column:
    """The different runs of letters and digits of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0))


def compare_words(log: DataFrame, products: DataFrame) -> DataFrame:
    """Searches, searchers and products per word of the search texts or product names.

    Both sides are counted first and then meet in a full join with one row per
    word, so a word in a third of all searches is no hot key.  An hour of a
    user's searches is counted where its copies are dropped.  Every part holds an
    eighth of what a task reads of the log, so its memory stays the same as the log grows.
    """
    parts = 8 * log.rdd.getNumPartitions()
    wanted = (log.select("userid", hour_chunk().alias("_hour"), "searchid", "query").repartition(parts, "userid", "_hour")
              .dropDuplicates(["userid", "_hour", "searchid"])
              .select("userid", "_hour", F.explode(words_of("query")).alias("word"))
              .groupBy("userid", "_hour", "word").agg(F.count(F.lit(1)).alias("_n"))
              .repartition(parts, "word", "userid").groupBy("word", "userid").agg(F.sum("_n").alias("_n"))
              .groupBy("word").agg(F.sum("_n").alias("searches"), F.count("userid").alias("searchers")))
    offered = (products.select("product_id", F.explode(words_of("name")).alias("word")).distinct()
               .groupBy("word").agg(F.count("product_id").alias("products")))
    return wanted.join(offered, "word", "full").na.fill(0).select("word", "searches", "searchers", "products")


def search_catalog_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that customers search for beside those that product names use."""
    return compare_words(read_table(spark, data_dir, "search_log"), read_table(spark, data_dir, "products"))


SEARCH_CATALOG_WORDS_SQL = r"""
WITH s AS (SELECT DISTINCT ON (searchid) searchid, userid, query FROM search_log),
w AS (SELECT DISTINCT searchid, userid, unnest(regexp_extract_all(lower(query), '[\p{L}\p{Nd}]+')) AS word FROM s),
n AS (SELECT DISTINCT product_id, unnest(regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')) AS word FROM products),
a AS (SELECT word, count(*) AS searches, count(DISTINCT userid) AS searchers FROM w GROUP BY word),
b AS (SELECT word, count(*) AS products FROM n GROUP BY word)
SELECT word, coalesce(searches, 0) AS searches, coalesce(searchers, 0) AS searchers, coalesce(products, 0) AS products
FROM a FULL JOIN b USING (word)
"""
