"""Search-log jobs: final-search labelling, its reports and log audits.

A *sequence* is all searches of one user on one device on one calendar day
(year, month and day as logged).  Each search is labelled from the next search
of its sequence: 1 when it is the last one or the user paused longer than
``idle`` seconds (final), 2 when the next text is shorter and came after more
than ``shorten`` seconds (a shortened reformulation), else 0.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.quality import check_constraints
from marketlens.operators.sequences import next_in_sequence, with_sequence_key
from marketlens.session import fresh_work_dir
from marketlens.sources.tables import SCHEMAS, read_table, write_table

SEQUENCE_KEYS = ["year", "month", "day", "userid", "devicetype", "deviceid"]
LABEL_COLUMNS = ["searchid", "year", "month", "day", "userid", "ts", "devicetype",
                 "deviceid", "query", "next_query", "is_final"]


def hour_chunk(ts: str = "ts") -> Column:
    """Whole hours since 1970 of a zone-free timestamp: the chunk of a sequence."""
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            F.col(ts))


def label_searches(log: DataFrame, idle: int = 180, shorten: int = 60) -> DataFrame:
    """Label every search of ``log`` (one row per searchid).

    Copies of a search (same searchid) count once.  Thresholds are strict
    and in seconds; lengths count Unicode characters, trailing spaces too.
    """
    searches = log.drop("received_at")
    keyed = with_sequence_key(searches, SEQUENCE_KEYS, hour_chunk())
    # Copies share every column, sequence and chunk included, so they are
    # dropped inside the sequence shuffle instead of in a shuffle of their own.
    nxt = next_in_sequence(keyed, ["ts", "searchid"], ["ts", "query"], dedupe=["searchid"])
    gap = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("next_ts"))
    is_final = (F.when(~F.col("_has_next") | F.col("next_query").isNull()
                       | (gap > idle * 1_000_000), F.lit(1))
                 .when((F.length("next_query") < F.length("query"))
                       & (gap > shorten * 1_000_000), F.lit(2))
                 .otherwise(F.lit(0)))
    return nxt.withColumn("is_final", is_final.cast("int")).select(*LABEL_COLUMNS)


def final_search_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of every search in the log."""
    return label_searches(read_table(spark, data_dir, "search_log"))


FINAL_SEARCH_LABELS_SQL = """
WITH d AS (SELECT DISTINCT ON (searchid) * FROM search_log),
s AS (
  SELECT *, lead(query) OVER w AS next_query, lead(ts) OVER w AS next_ts,
         lead(searchid) OVER w AS next_id
  FROM d
  WINDOW w AS (PARTITION BY year, month, day, userid, devicetype, deviceid
               ORDER BY ts, searchid))
SELECT searchid, year, month, day, userid, ts, devicetype, deviceid, query, next_query,
  CAST(CASE WHEN next_id IS NULL OR next_query IS NULL
              OR epoch_us(next_ts) - epoch_us(ts) > 180000000 THEN 1
            WHEN length(next_query) < length(query)
              AND epoch_us(next_ts) - epoch_us(ts) > 60000000 THEN 2
            ELSE 0 END AS INTEGER) AS is_final
FROM s
"""


def final_search_report_of(log: DataFrame, year: int = 2024, month: int = 9, day: int = 15,
                           devicetype: str = "Android") -> DataFrame:
    """Final and shortened searches of one day on one device type.

    The day and device type are part of the sequence key, so keeping only
    those rows before labelling yields exactly the labels of the whole log
    while reading one day's rows (the filter reaches the Parquet scan).
    """
    day_rows = log.where((F.col("year") == year) & (F.col("month") == month)
                         & (F.col("day") == day) & (F.col("devicetype") == devicetype))
    return (label_searches(day_rows).where(F.col("is_final") > 0)
            .orderBy("userid", "deviceid", "ts", "searchid"))


def final_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final and shortened searches on Android on 2024-09-15."""
    return final_search_report_of(read_table(spark, data_dir, "search_log"))


FINAL_SEARCH_REPORT_SQL = f"""
SELECT * FROM ({FINAL_SEARCH_LABELS_SQL}) l
WHERE year = 2024 AND month = 9 AND day = 15 AND devicetype = 'Android' AND is_final > 0
ORDER BY userid, deviceid, ts, searchid
"""


def daily_outcomes(labels: DataFrame) -> DataFrame:
    """Searches, distinct users and final labels per day and device type."""
    return (labels.groupBy("year", "month", "day", "devicetype").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("userid").alias("users"),
        F.count_if(F.col("is_final") == 1).alias("final_1"),
        F.count_if(F.col("is_final") == 2).alias("final_2"))
        .withColumn("final_share",
                    (F.col("final_1") + F.col("final_2")).cast("double") / F.col("searches")))


def daily_search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dashboard of searches and final labels per device type."""
    return daily_outcomes(final_search_labels(spark, data_dir))


DAILY_SEARCH_OUTCOMES_SQL = f"""
SELECT year, month, day, devicetype, count(*) AS searches, count(DISTINCT userid) AS users,
  count(*) FILTER (WHERE is_final = 1) AS final_1,
  count(*) FILTER (WHERE is_final = 2) AS final_2,
  CAST(count(*) FILTER (WHERE is_final > 0) AS DOUBLE) / count(*) AS final_share
FROM ({FINAL_SEARCH_LABELS_SQL}) l
GROUP BY year, month, day, devicetype
"""

# Rules declared for the search table: unique id, required year and month,
# year within 2000..2024 and month within 1..12.
YEAR_RANGE = (2000, 2024)
MONTH_RANGE = (1, 12)
RULES = ["searchid_unique", "year_not_null", "year_range", "month_not_null", "month_range"]


def _rule_flags() -> dict[str, Column]:
    year, month = F.col("year"), F.col("month")
    return {
        "year_not_null": year.isNull(),
        "year_range": year.isNotNull() & ~year.between(*YEAR_RANGE),
        "month_not_null": month.isNull(),
        "month_range": month.isNotNull() & ~month.between(*MONTH_RANGE),
    }


def constraint_violations(log: DataFrame) -> DataFrame:
    """Rows breaking each rule of the search table; always one row per rule."""
    year, month = F.col("year"), F.col("month")
    return check_constraints(
        log, unique={"searchid_unique": ["searchid"]},
        not_null={"year_not_null": "year", "month_not_null": "month"},
        checks={"year_range": year.between(*YEAR_RANGE),
                "month_range": month.between(*MONTH_RANGE)})


def search_log_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation count per declared rule of the search table."""
    return constraint_violations(read_table(spark, data_dir, "search_log"))


SEARCH_LOG_CONSTRAINT_CHECK_SQL = """
WITH c AS (SELECT searchid, count(*) AS n FROM search_log GROUP BY searchid)
SELECT 'searchid_unique' AS rule,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1 AND searchid IS NOT NULL), 0) AS BIGINT)
       AS violations FROM c
UNION ALL SELECT 'year_not_null', count(*) FILTER (WHERE year IS NULL) FROM search_log
UNION ALL SELECT 'year_range', count(*) FILTER (WHERE year NOT BETWEEN 2000 AND 2024) FROM search_log
UNION ALL SELECT 'month_not_null', count(*) FILTER (WHERE month IS NULL) FROM search_log
UNION ALL SELECT 'month_range', count(*) FILTER (WHERE month NOT BETWEEN 1 AND 12) FROM search_log
"""


def sort_by_rules(log: DataFrame) -> DataFrame:
    """Sort the raw log into table ``search`` (one row per searchid) or ``quarantine``.

    Copies of a searchid that agree in every column collapse to one row;
    when they disagree, every copy is rejected under ``searchid_unique``.
    All columns stay; ``rules`` lists the broken rules and ``table`` says where
    a row belongs.  Copies meet in one shuffle on searchid.
    """
    whole = F.struct(*[F.col(c) for c in log.columns])
    same = Window.partitionBy("searchid")
    broken = F.filter(F.array(
        *[F.when(cond, F.lit(name)) for name, cond in _rule_flags().items()],
        F.when(~F.col("_same"), F.lit("searchid_unique"))), lambda x: x.isNotNull())
    checked = (log.withColumn("_same", F.min(whole).over(same).eqNullSafe(F.max(whole).over(same)))
               .withColumn("_copy", F.row_number().over(same.orderBy("searchid")))
               .withColumn("rules", broken))
    good = F.size("rules") == 0
    return (checked.where(~good | (F.col("_copy") == 1))
            .withColumn("table", F.when(good, F.lit("search")).otherwise(F.lit("quarantine")))
            .drop("_same", "_copy"))


def loaded_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Table ``search`` or ``quarantine`` (with ``rules``) as :func:`load_search_log` left it."""
    schema = T.StructType([*SCHEMAS["search_log"].fields,
                           T.StructField("rules", T.ArrayType(T.StringType())),
                           T.StructField("table", T.StringType())])
    rows = spark.read.schema(schema).parquet(os.path.join(out_dir, "search_load"))
    return rows.where(F.col("table") == table).drop("table", *["rules"] * (table == "search"))


def load_search_log(spark: SparkSession, raw_path: str, out_dir: str) -> dict[str, int]:
    """Load a raw search-log export into ``out_dir``/search_load, one folder per table.

    The export is read once, with the declared schema, and one write replaces
    both the accepted and the rejected rows.  Returns both counts, which come
    from the file footers.  Rerunning on the same input rewrites the same tables.
    """
    raw = spark.read.schema(SCHEMAS["search_log"]).parquet(raw_path)
    write_table(sort_by_rules(raw), os.path.join(out_dir, "search_load"), partition_by=["table"])
    return {"accepted": loaded_table(spark, out_dir, "search").count(),
            "rejected": loaded_table(spark, out_dir, "quarantine").count()}


def search_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the search log into a fresh folder and return the accepted table."""
    out_dir = fresh_work_dir(spark, "search-load")
    load_search_log(spark, os.path.join(data_dir, "search_log.parquet"), out_dir)
    return loaded_table(spark, out_dir, "search")


SEARCH_LOG_LOAD_SQL = """
WITH g AS (
  SELECT searchid, count(DISTINCT (year, month, day, userid, ts, devicetype, deviceid,
                                   query, received_at)) AS versions
  FROM search_log GROUP BY searchid)
SELECT DISTINCT s.* FROM search_log s JOIN g USING (searchid)
WHERE g.versions = 1 AND s.year BETWEEN 2000 AND 2024 AND s.month BETWEEN 1 AND 12
"""


def duplicate_search_ids(log: DataFrame) -> DataFrame:
    """Search ids on more than one row, and whether all copies agree."""
    whole = F.struct(*[F.col(c) for c in log.columns])
    return (log.groupBy("searchid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(whole).eqNullSafe(F.max(whole)).alias("identical"))
        .where(F.col("copies") > 1))


def search_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of repeated search ids."""
    return duplicate_search_ids(read_table(spark, data_dir, "search_log"))


SEARCH_DUPLICATE_IDS_SQL = """
SELECT searchid, count(*) AS copies,
  count(DISTINCT (year, month, day, userid, ts, devicetype, deviceid, query, received_at)) = 1
    AS identical
FROM search_log GROUP BY searchid HAVING count(*) > 1
"""


def frequent_queries(log: DataFrame, support: float = 0.001, tracked: int = 100_000) -> DataFrame:
    """Search texts holding at least ``support`` of all searches, approximately.

    One pass of Spark's mergeable frequent-items sketch (``approx_top_k``),
    combined per partition before the shuffle, so memory stays bounded by the
    number of tracked items whatever the log size.  Texts are reported when
    their estimate reaches three quarters of the support, which keeps every
    text at the support and none below half of it for the sketch's error of
    a small fraction of ``support``.
    """
    searches = log.dropDuplicates(["searchid"]).where(F.col("query").isNotNull())
    k = int(2 / support)
    summary = searches.agg(
        F.expr(f"approx_top_k(query, {k}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"))
    return (summary.select(F.explode("top").alias("t"), "n")
            .where(F.col("t.count") >= F.lit(0.75 * support) * F.col("n"))
            .select(F.col("t.item").alias("query"), F.col("t.count").alias("approx_count")))


def top_search_queries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent search texts, approximately, in one bounded-memory pass."""
    return frequent_queries(read_table(spark, data_dir, "search_log"))


def daily_active_searchers(log: DataFrame, lg_k: int = 16) -> DataFrame:
    """Distinct users per day and device type from mergeable HLL sketches."""
    return (log.groupBy("year", "month", "day", "devicetype")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userid", lg_k)).alias("approx_users")))


def daily_active_searchers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct searching users per day and device type."""
    return daily_active_searchers(read_table(spark, data_dir, "search_log"))


def session_lengths(labels: DataFrame) -> DataFrame:
    """Searches, duration and final labels per sequence (user, device, day).

    One aggregate over the labelled searches, combined map-side before the
    shuffle, so a user with very many searches costs one running total.
    """
    return labels.groupBy(*SEQUENCE_KEYS).agg(
        F.count(F.lit(1)).alias("searches"),
        (F.timestamp_diff("MICROSECOND", F.min("ts"), F.max("ts")) / 1_000_000.0)
        .alias("duration_seconds"),
        F.count_if(F.col("is_final") == 1).alias("final_1"),
        F.count_if(F.col("is_final") == 2).alias("final_2"))


def search_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every search sequence, with its final and shortened searches."""
    return session_lengths(final_search_labels(spark, data_dir))


SEARCH_SESSION_LENGTHS_SQL = f"""
SELECT year, month, day, userid, devicetype, deviceid, count(*) AS searches,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS duration_seconds,
  count(*) FILTER (WHERE is_final = 1) AS final_1,
  count(*) FILTER (WHERE is_final = 2) AS final_2
FROM ({FINAL_SEARCH_LABELS_SQL}) l
GROUP BY year, month, day, userid, devicetype, deviceid
"""
