"""Shopping-survey exploration: profiles, frequencies, coverage and association."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import clean_double
from marketlens.operators.association import chi_square_association
from marketlens.operators.profiling import (describe_categorical, describe_numeric, histogram,
                                            value_counts)
from marketlens.operators.relational import attach_one_row, duplicate_keys
from marketlens.sources.tables import read_table

TEXT_COLUMNS = ["gender", "item_purchased", "category", "color", "season",
                "frequency_of_purchases"]
# Seasons in calendar order, as written in the survey.
SEASONS = ["Winter", "Spring", "Summer", "Fall"]


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_responses")


def survey_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` responses by customer id, remaining columns breaking ties."""
    df = _survey(spark, data_dir)
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c != "customer_id"]
    return df.orderBy(F.col("customer_id").asc_nulls_first(), *rest).limit(n)


SURVEY_PREVIEW_SQL = """
SELECT * FROM survey_responses ORDER BY customer_id NULLS FIRST, age NULLS FIRST,
  gender NULLS FIRST, item_purchased NULLS FIRST, category NULLS FIRST,
  purchase_amount_usd NULLS FIRST, color NULLS FIRST, season NULLS FIRST,
  frequency_of_purchases NULLS FIRST, previous_purchases NULLS FIRST LIMIT 5
"""


def survey_describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_categorical(_survey(spark, data_dir), TEXT_COLUMNS)


SURVEY_DESCRIBE_CATEGORICAL_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS filled, count(DISTINCT {c}) AS distinct_values,
  (SELECT {c} FROM survey_responses WHERE {c} IS NOT NULL GROUP BY {c}
   ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  coalesce((SELECT count(*) FROM survey_responses WHERE {c} IS NOT NULL GROUP BY {c}
   ORDER BY count(*) DESC LIMIT 1), 0) AS top_count
FROM survey_responses""" for c in TEXT_COLUMNS)


def survey_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_keys(_survey(spark, data_dir), ["customer_id"])


SURVEY_DUPLICATE_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS copies FROM survey_responses GROUP BY customer_id
HAVING count(*) > 1
"""


def survey_customers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per gender (with a customer id); repeated responses count."""
    return (_survey(spark, data_dir).where(F.col("gender").isNotNull())
            .groupBy("gender").agg(F.count("customer_id").alias("customers"))
            .orderBy(F.col("customers").desc()))


SURVEY_CUSTOMERS_BY_GENDER_SQL = """
SELECT gender, count(customer_id) AS customers FROM survey_responses
WHERE gender IS NOT NULL GROUP BY gender ORDER BY customers DESC
"""


def purchase_amount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses and total amount per category; NaN amounts are missing."""
    return (_survey(spark, data_dir).where(F.col("category").isNotNull())
            .groupBy("category").agg(
                F.count(F.lit(1)).alias("responses"),
                F.sum(clean_double("purchase_amount_usd")).alias("total_amount")))


PURCHASE_AMOUNT_BY_CATEGORY_SQL = """
SELECT category, count(*) AS responses,
  sum(CASE WHEN isnan(purchase_amount_usd) THEN NULL ELSE purchase_amount_usd END) AS total_amount
FROM survey_responses WHERE category IS NOT NULL GROUP BY category
"""


def purchase_amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _survey(spark, data_dir).where(F.col("category").isNotNull())
    return describe_numeric(df, "purchase_amount_usd", ["category"])


def _describe_sql(table: str, value: str, by: str, where: str) -> str:
    v = f"CASE WHEN isnan({value}) THEN NULL ELSE {value} END"
    return f"""
SELECT {by}, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, min({v}) AS min,
  quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50,
  quantile_cont({v}, 0.75) AS q75, max({v}) AS max
FROM {table} WHERE {where} GROUP BY {by}
"""


PURCHASE_AMOUNT_DESCRIBE_SQL = _describe_sql("survey_responses", "purchase_amount_usd",
                                             "category", "category IS NOT NULL")


def survey_age_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return (value_counts(_survey(spark, data_dir), ["age"], "counts")
            .orderBy(F.col("counts").desc(), F.col("age")))


SURVEY_AGE_FREQUENCY_SQL = """
SELECT age, count(*) AS counts FROM survey_responses WHERE age IS NOT NULL GROUP BY age
ORDER BY counts DESC, age
"""


def purchase_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _survey(spark, data_dir).where(F.col("category").isNotNull())
    return histogram(df, "purchase_amount_usd", width=10.0, origin=0.0, by=["category"])


PURCHASE_AMOUNT_HISTOGRAM_SQL = """
SELECT category, floor(purchase_amount_usd / 10) * 10 AS bin_start,
       floor(purchase_amount_usd / 10) * 10 + 10 AS bin_end, count(*) AS count
FROM survey_responses
WHERE category IS NOT NULL AND purchase_amount_usd IS NOT NULL AND NOT isnan(purchase_amount_usd)
GROUP BY ALL
"""


def season_color_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct colours per season and whether a season has every colour."""
    df = _survey(spark, data_dir)
    all_colors = df.agg(F.count_distinct("color").alias("_all"))
    per = (df.where(F.col("season").isNotNull() & F.col("color").isNotNull())
           .groupBy("season").agg(F.count_distinct("color").alias("colors")))
    return (attach_one_row(per, all_colors)
            .select("season", "colors", (F.col("colors") == F.col("_all")).alias("all_colors")))


SEASON_COLOR_COVERAGE_SQL = """
SELECT season, count(DISTINCT color) AS colors,
  count(DISTINCT color) = (SELECT count(DISTINCT color) FROM survey_responses) AS all_colors
FROM survey_responses WHERE season IS NOT NULL AND color IS NOT NULL GROUP BY season
"""


def season_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per season and the change from the previous season.

    The change is a window over at most four aggregated rows.
    """
    order = F.array_position(F.array(*[F.lit(s) for s in SEASONS]), F.col("season"))
    per = (_survey(spark, data_dir).where(F.col("season").isin(SEASONS))
           .groupBy("season").agg(F.count_distinct("customer_id").alias("customers"))
           .withColumn("_o", order))
    w = Window.orderBy("_o")
    return per.select("season", "customers",
                      (F.col("customers") - F.lag("customers").over(w)).alias("change"))


SEASON_ACTIVE_CUSTOMERS_SQL = """
WITH p AS (SELECT season, count(DISTINCT customer_id) AS customers,
             list_position(['Winter', 'Spring', 'Summer', 'Fall'], season) AS o
           FROM survey_responses WHERE season IN ('Winter', 'Spring', 'Summer', 'Fall')
           GROUP BY season)
SELECT season, customers, customers - lag(customers) OVER (ORDER BY o) AS change FROM p
"""


def item_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(_survey(spark, data_dir), ["item_purchased", "season"])


ITEM_SEASON_COUNTS_SQL = """
SELECT item_purchased, season, count(*) AS count FROM survey_responses
WHERE item_purchased IS NOT NULL AND season IS NOT NULL GROUP BY ALL
"""


def category_season_association(spark: SparkSession, data_dir: str) -> DataFrame:
    return chi_square_association(_survey(spark, data_dir), "category", "season")


CATEGORY_SEASON_ASSOCIATION_SQL = """
WITH o AS (SELECT category, season, count(*) AS o FROM survey_responses
           WHERE category IS NOT NULL AND season IS NOT NULL GROUP BY ALL),
r AS (SELECT category, sum(o) AS r FROM o GROUP BY category),
c AS (SELECT season, sum(o) AS c FROM o GROUP BY season),
t AS (SELECT sum(o) AS n, (SELECT count(*) FROM r) AS nr, (SELECT count(*) FROM c) AS nc FROM o),
x AS (SELECT t.n * (sum(o.o * o.o / (r.r * c.c)) - 1) AS chi2 FROM o
      JOIN r USING (category) JOIN c USING (season), t GROUP BY t.n)
SELECT CAST(t.n AS BIGINT) AS n, x.chi2, CAST((t.nr - 1) * (t.nc - 1) AS BIGINT) AS dof,
  CASE WHEN least(t.nr, t.nc) > 1 THEN sqrt(x.chi2 / (t.n * (least(t.nr, t.nc) - 1))) END
  AS cramers_v
FROM t, x
"""


def letter_frequency(df: DataFrame, text: str) -> DataFrame:
    """Occurrences of each Unicode letter in lower-cased ``text``."""
    letters = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(\p{L})"), 1)
    return (df.where(F.col(text).isNotNull())
            .select(F.explode(letters).alias("letter"))
            .groupBy("letter").agg(F.count(F.lit(1)).alias("count")))


def item_letter_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return letter_frequency(_survey(spark, data_dir), "item_purchased")


ITEM_LETTER_FREQUENCY_SQL = """
SELECT letter, count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(lower(item_purchased), '\\p{L}')) AS letter
  FROM survey_responses WHERE item_purchased IS NOT NULL) GROUP BY letter
"""


def buyer_groups(survey: DataFrame) -> DataFrame:
    """Per gender and, separately, per age: customers, their purchases, weekly buyers and the dearest purchases.

    Both attributes come from one pass (grouping sets).  A repeated response
    counts once.  Earlier purchases are summed for genders only, because a
    customer's age changes over time.  Missing amounts are never the dearest.
    """
    amount = clean_double("purchase_amount_usd")
    by_age = F.grouping("gender") == 1
    return (survey.dropDuplicates(["customer_id"])
            .withColumn("_dearest", F.coalesce(amount == survey.agg(F.max(amount)).scalar(), F.lit(False)))
            .groupingSets([["gender"], ["age"]], "gender", "age")
            .agg(F.when(by_age, "age").otherwise("gender").alias("attribute"),
                 F.count(F.lit(1)).alias("customers"),
                 F.when(~by_age, F.coalesce(F.sum("previous_purchases"), F.lit(0))).alias("previous_purchases"),
                 F.count_if(F.col("frequency_of_purchases") == "Weekly").alias("weekly_customers"),
                 F.count_if("_dearest").alias("dearest_purchases"))
            .select("attribute", F.when(F.col("attribute") == "age", F.col("age").cast("string"))
                    .otherwise(F.col("gender")).alias("value"),
                    "customers", "previous_purchases", "weekly_customers", "dearest_purchases"))


def survey_buyer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which gender and which age buys most, most often and the dearest goods."""
    return buyer_groups(_survey(spark, data_dir))


SURVEY_BUYER_GROUPS_SQL = """
WITH s AS (SELECT DISTINCT ON (customer_id) *, CASE WHEN NOT isnan(purchase_amount_usd) THEN purchase_amount_usd END AS amount
           FROM survey_responses),
a AS (SELECT *, coalesce(amount = (SELECT max(amount) FROM s), false) AS dearest FROM s)
SELECT 'gender' AS attribute, gender AS value, count(*) AS customers, CAST(sum(previous_purchases) AS BIGINT) AS previous_purchases,
  count(*) FILTER (WHERE frequency_of_purchases = 'Weekly') AS weekly_customers, count(*) FILTER (WHERE dearest) AS dearest_purchases
FROM a GROUP BY gender
UNION ALL
SELECT 'age', CAST(age AS VARCHAR), count(*), NULL, count(*) FILTER (WHERE frequency_of_purchases = 'Weekly'),
  count(*) FILTER (WHERE dearest) FROM a GROUP BY age
"""
