"""Association between two categorical columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.relational import attach_one_row


def chi_square_association(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson chi-square, degrees of freedom and Cramer's V of ``a`` by ``b``.

    Uses chi2 = n (sum o^2 / (r c) - 1) over the cells present, so only the
    two-way counts and their margins are ever built -- never the full
    contingency table with its empty cells.
    """
    cells = (df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
             .groupBy(a, b).agg(F.count(F.lit(1)).alias("_o")))
    rows = cells.groupBy(a).agg(F.sum("_o").alias("_r"))
    cols = cells.groupBy(b).agg(F.sum("_o").alias("_c"))
    terms = (cells.join(rows, a).join(cols, b)
             .select((F.col("_o").cast("double") * F.col("_o")
                      / (F.col("_r").cast("double") * F.col("_c"))).alias("_t"), "_o"))
    totals = terms.agg(F.sum("_o").alias("n"), F.sum("_t").alias("_s"))
    sizes = attach_one_row(rows.agg(F.count(F.lit(1)).alias("_nr")),
                           cols.agg(F.count(F.lit(1)).alias("_nc")))
    k = F.least("_nr", "_nc")
    chi2 = F.col("n") * (F.col("_s") - 1)
    return attach_one_row(totals, sizes).select(
        F.col("n").cast("bigint").alias("n"), chi2.alias("chi2"),
        ((F.col("_nr") - 1) * (F.col("_nc") - 1)).cast("bigint").alias("dof"),
        F.when(k > 1, F.sqrt(chi2 / (F.col("n") * (k - 1)))).alias("cramers_v"))
