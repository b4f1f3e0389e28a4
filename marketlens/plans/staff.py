"""Highest and lowest earners per industry, with and without ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import full_name
from marketlens.operators.ranks import exact_quantiles
from marketlens.operators.relational import join_by_groups
from marketlens.sources.tables import read_table

COLUMNS = ["id", "first_name", "last_name", "salary", "industry"]


def earners_all_ties(staff: DataFrame, extreme: str = "max") -> DataFrame:
    """Each employee with every top (or bottom) earner of the industry.

    The extreme is a per-industry aggregate joined back to find the tied
    earners; employees then join those earners by industry.  A NULL
    industry, or one without salaries, gives one row with no earner.
    """
    agg = F.max if extreme == "max" else F.min
    target = staff.where(F.col("industry").isNotNull()).groupBy("industry").agg(
        agg("salary").alias("_target"))
    earners = (staff.join(target, "industry")
               .where(F.col("salary") == F.col("_target"))
               .select("industry", full_name("first_name", "last_name").alias("earner_name")))
    return (staff.select(*COLUMNS).join(earners, "industry", "left")
            .select(*COLUMNS, "earner_name")
            .orderBy(F.col("industry"), F.col("salary").desc()))


def earner_one(staff: DataFrame, extreme: str = "max") -> DataFrame:
    """Each employee once, with one top (or bottom) earner of the industry.

    In each industry (NULL being one) employees are ordered by salary
    descending with NULLs first, then by id; the top earner is the first of
    that order and the bottom earner the last.  Both are found with a
    per-industry ``min_by``/``max_by`` -- an aggregate that is combined before
    the shuffle -- and joined back NULL-safely, so a dominant industry costs
    no more than a small one.
    """
    order = F.struct(F.col("salary").isNotNull(), -F.col("salary"), F.col("id"))
    pick = F.min_by if extreme == "max" else F.max_by
    name = full_name("first_name", "last_name")
    chosen = staff.groupBy("industry").agg(pick(name, order).alias("earner_name"))
    s = staff.select(*COLUMNS)
    return (s.join(chosen, s.industry.eqNullSafe(chosen.industry), "left")
            .select(*[s[c] for c in COLUMNS], chosen.earner_name))


def pay_summary(staff: DataFrame) -> DataFrame:
    """Headcount, salary range, median, mean and both extreme earners per industry.

    Missing salaries count as employees and nowhere else, so they never win.
    Ties go to the smallest id.  An industry without salaries has NULLs.
    """
    name, salary = full_name("first_name", "last_name"), F.col("salary").cast("long")
    earner = lambda measure: F.min_by(name, F.when(salary.isNotNull(), F.struct(measure, F.col("id"), name)))
    summary = staff.groupBy("industry").agg(
        F.count(F.lit(1)).alias("employees"), F.count("salary").alias("paid"),
        F.min("salary").alias("lowest"), F.avg("salary").alias("mean"), F.max("salary").alias("highest"),
        earner(-salary).alias("top_earner"), earner(salary).alias("bottom_earner"))
    median = exact_quantiles(staff, ["industry"], "salary", [0.5], ["median"])
    return join_by_groups(summary, median, ["industry"], "left").select(
        "industry", "employees", "paid", "lowest", "median", "mean", "highest", "top_earner", "bottom_earner")


def industry_pay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_summary(read_table(spark, data_dir, "staff_pay"))


INDUSTRY_PAY_SUMMARY_SQL = """
WITH s AS (SELECT *, concat_ws('', first_name, ' ', last_name) AS name FROM staff_pay)
SELECT industry, count(*) AS employees, count(salary) AS paid, min(salary) AS lowest,
  median(salary) AS median, avg(salary) AS mean, max(salary) AS highest,
  arg_min(name, (-salary, id, name)) FILTER (WHERE salary IS NOT NULL) AS top_earner,
  arg_min(name, (salary, id, name)) FILTER (WHERE salary IS NOT NULL) AS bottom_earner
FROM s GROUP BY industry
"""


def industry_top_earner_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return earners_all_ties(read_table(spark, data_dir, "staff_pay"), "max")


def industry_bottom_earner_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return earners_all_ties(read_table(spark, data_dir, "staff_pay"), "min")


def industry_top_earner_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return earner_one(read_table(spark, data_dir, "staff_pay"), "max")


def industry_bottom_earner_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return earner_one(read_table(spark, data_dir, "staff_pay"), "min")


def _all_ties_sql(agg: str) -> str:
    return f"""
WITH t AS (SELECT industry, {agg}(salary) AS target FROM staff_pay
           WHERE industry IS NOT NULL GROUP BY industry),
e AS (SELECT s.industry, concat_ws('', s.first_name, ' ', s.last_name) AS earner_name
      FROM staff_pay s JOIN t ON s.industry = t.industry AND s.salary = t.target)
SELECT s.id, s.first_name, s.last_name, s.salary, s.industry, e.earner_name
FROM staff_pay s LEFT JOIN e ON s.industry = e.industry
ORDER BY s.industry, s.salary DESC
"""


def _one_sql(frame_fn: str) -> str:
    return f"""
SELECT id, first_name, last_name, salary, industry,
  {frame_fn}(concat_ws('', first_name, ' ', last_name)) OVER (
    PARTITION BY industry ORDER BY salary DESC NULLS FIRST, id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS earner_name
FROM staff_pay
"""


INDUSTRY_TOP_EARNER_ALL_TIES_SQL = _all_ties_sql("max")
INDUSTRY_BOTTOM_EARNER_ALL_TIES_SQL = _all_ties_sql("min")
INDUSTRY_TOP_EARNER_ONE_SQL = _one_sql("first_value")
INDUSTRY_BOTTOM_EARNER_ONE_SQL = _one_sql("last_value")
