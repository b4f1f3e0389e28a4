"""Film events: spoken words, deaths and the gaps between words."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import guarded_ratio
from marketlens.operators.density import kernel_density, kernel_density_approx
from marketlens.operators.relational import join_by_groups
from marketlens.operators.sequences import previous_in_sequence, with_sequence_key
from marketlens.sources.tables import read_table

# Word labels in rule order: (substring, label).  Tests are case-sensitive
# substring matches on the word as stored, and the LAST matching rule wins.
WORD_RULES = [
    ("blast", "blast"),
    ("heck", "heck"),
    ("dang", "dang"),
    ("crud", "crud"),
    ("gosh", "gosh"),
    ("golly ", "gosh"),
]
DEFAULT_LABEL = "others"
GAP_SCALE = 6
DENSITY_WIDTH = 0.05
GRID_POINTS = 500
# Chunk length (minutes of film time) that splits very long event sequences.
CHUNK_MINUTES = 10.0


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_events")


def death_ratio(events: DataFrame, fill_missing: bool = False) -> DataFrame:
    """Word and death counts per film and deaths / (deaths + words).

    A type that a film lacks gives a NULL count and a ratio of 0.0.  With
    ``fill_missing`` it counts as 0 instead, so a film of deaths alone has ratio 1.
    """
    per = (events.where(F.col("type").isin("word", "death")).groupBy("movie").agg(
        F.count_if(F.col("type") == "word").alias("_w"),
        F.count_if(F.col("type") == "death").alias("_d")))
    words, deaths = (F.when((F.col(c) > 0) | F.lit(fill_missing), F.col(c)) for c in ("_w", "_d"))
    return per.select("movie", words.alias("words"), deaths.alias("deaths"),
                      guarded_ratio(deaths, words).alias("ratio"))


def film_death_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return death_ratio(_events(spark, data_dir))


FILM_DEATH_RATIO_SQL = """
WITH p AS (SELECT movie, nullif(count(*) FILTER (WHERE type = 'word'), 0) AS words,
                  nullif(count(*) FILTER (WHERE type = 'death'), 0) AS deaths
           FROM film_events WHERE type IN ('word', 'death') GROUP BY movie)
SELECT movie, words, deaths,
  CASE WHEN words + deaths > 0 THEN CAST(deaths AS DOUBLE) / (deaths + words) ELSE 0.0 END AS ratio
FROM p
"""


def film_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_events(spark, data_dir).where(F.col("word").isNotNull()).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc()))


FILM_WORD_COUNTS_SQL = """
SELECT word, count(*) AS count FROM film_events WHERE word IS NOT NULL GROUP BY word
ORDER BY count DESC
"""


def label_words(events: DataFrame, rules=WORD_RULES, default: str = DEFAULT_LABEL) -> DataFrame:
    """Label each word event by the last matching rule (``default`` if none)."""
    word = F.col("word")
    label = None
    for term, name in reversed(rules):
        cond = word.contains(term)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    label = label.otherwise(F.lit(default))
    return (events.where(word.isNotNull())
            .select("movie", "word", "minutes_in", label.alias("label")))


def film_word_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_words(_events(spark, data_dir))


def _label_case_sql() -> str:
    whens = " ".join(f"WHEN contains(word, '{t}') THEN '{n}'" for t, n in reversed(WORD_RULES))
    return f"CASE {whens} ELSE '{DEFAULT_LABEL}' END"


FILM_WORD_LABELS_SQL = f"""
SELECT movie, word, minutes_in, {_label_case_sql()} AS label FROM film_events
WHERE word IS NOT NULL
"""


def film_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (label_words(_events(spark, data_dir)).groupBy("movie", "label")
            .agg(F.count(F.lit(1)).alias("count")))


FILM_LABEL_COUNTS_SQL = f"""
SELECT movie, label, count(*) AS count FROM ({FILM_WORD_LABELS_SQL}) GROUP BY movie, label
"""


def word_gaps(events: DataFrame, chunk_minutes: float = CHUNK_MINUTES,
              origin: float | None = 0.0) -> DataFrame:
    """Minutes since the film's previous word, from ``origin`` for the film's first words.

    Words are ordered by time, then text.  Every word at the film's earliest
    time (ties included) is measured from ``origin``; with None they have no gap.  The previous word
    is found with the skew-safe neighbour lookup, so one very long film does
    not end up in a single task.
    """
    words = events.where(F.col("word").isNotNull()).select("movie", "word", "minutes_in")
    keyed = with_sequence_key(words, ["movie"],
                              F.floor(F.col("minutes_in") / F.lit(chunk_minutes)))
    prev = previous_in_sequence(keyed, ["minutes_in", "word"], ["minutes_in"])
    first = words.groupBy("movie").agg(F.min("minutes_in").alias("_first"))
    prev_time = (F.when(F.col("minutes_in") == F.col("_first"), F.lit(origin).cast("double"))
                 .otherwise(F.col("prev_minutes_in")))
    return (prev.join(first, "movie")
            .select("movie", "word", "minutes_in", prev_time.alias("prev_time"))
            .withColumn("gap", F.col("minutes_in") - F.col("prev_time")))


def film_word_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_gaps(_events(spark, data_dir))


FILM_WORD_GAPS_SQL = """
WITH w AS (SELECT movie, word, minutes_in,
             lag(minutes_in) OVER (PARTITION BY movie ORDER BY minutes_in, word) AS p,
             min(minutes_in) OVER (PARTITION BY movie) AS first
           FROM film_events WHERE word IS NOT NULL)
SELECT movie, word, minutes_in, CASE WHEN minutes_in = first THEN 0.0 ELSE p END AS prev_time,
       minutes_in - CASE WHEN minutes_in = first THEN 0.0 ELSE p END AS gap
FROM w
"""


def summary(events: DataFrame) -> DataFrame:
    """Words, deaths, share of deaths, and mean and longest time between words per film.

    The time before a film's first word is no gap; a film with fewer than two
    words has none.  Films without a word or death event have no row.
    """
    counts = (events.where(F.col("type").isin("word", "death")).groupBy("movie")
              .agg(F.count_if(F.col("type") == "word").alias("words"),
                   F.count_if(F.col("type") == "death").alias("deaths")))
    n, time = F.count(F.lit(1)), F.col("minutes_in")
    gaps = word_gaps(events, origin=None).groupBy("movie").agg(
        F.when(n > 1, (F.max(time) - F.min(time)) / (n - 1)).alias("mean_gap"),
        # Words at the film's first moment have no gap of their own, but 0 minutes between them.
        F.when(n > 1, F.coalesce(F.max("gap"), F.lit(0.0))).alias("longest_gap"))
    return join_by_groups(counts, gaps, ["movie"], "left").select(
        "movie", "words", "deaths", (F.col("deaths") / (F.col("words") + F.col("deaths"))).alias("death_share"),
        "mean_gap", "longest_gap")


def film_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary(_events(spark, data_dir))


FILM_SUMMARY_SQL = """
WITH w AS (SELECT movie, minutes_in - lag(minutes_in) OVER (PARTITION BY movie ORDER BY minutes_in) AS gap
           FROM film_events WHERE word IS NOT NULL),
g AS (SELECT movie, avg(gap) AS mean_gap, max(gap) AS longest_gap FROM w GROUP BY movie),
c AS (SELECT movie, count(*) FILTER (WHERE type = 'word') AS words,
        count(*) FILTER (WHERE type = 'death') AS deaths
      FROM film_events WHERE type IN ('word', 'death') GROUP BY movie)
SELECT c.movie, words, deaths, deaths / (words + deaths) AS death_share, mean_gap, longest_gap
FROM c LEFT JOIN g ON c.movie IS NOT DISTINCT FROM g.movie
"""


def film_negative_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit: gaps below zero (expected empty)."""
    return film_word_gaps(spark, data_dir).where(F.col("gap") < 0)


FILM_NEGATIVE_GAPS_SQL = f"SELECT * FROM ({FILM_WORD_GAPS_SQL}) WHERE gap < 0"


def gap_distribution(gaps: DataFrame, scale: int = GAP_SCALE) -> DataFrame:
    """Count per film and gap rounded half away from zero to ``scale`` decimals."""
    return (gaps.groupBy("movie", F.round("gap", scale).alias("gap_value"))
            .agg(F.count(F.lit(1)).alias("count")))


def film_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_distribution(film_word_gaps(spark, data_dir))


FILM_GAP_DISTRIBUTION_SQL = f"""
SELECT movie, round(gap, 6) AS gap_value, count(*) AS count FROM ({FILM_WORD_GAPS_SQL})
GROUP BY ALL
"""


def density_histogram(gaps: DataFrame, width: float = DENSITY_WIDTH) -> DataFrame:
    """Per-film histogram of area one, bins starting at the film's smallest gap."""
    stats = gaps.groupBy("movie").agg(F.count("gap").alias("_n"), F.min("gap").alias("_m"))
    b = F.floor((F.col("gap") - F.col("_m")) / F.lit(width))
    binned = (gaps.join(stats, "movie").groupBy("movie", b.alias("_b"))
              .agg(F.count(F.lit(1)).alias("_c"), F.first("_m").alias("_m"),
                   F.first("_n").alias("_n")))
    start = F.col("_m") + F.col("_b") * F.lit(width)
    return binned.select("movie", start.alias("bin_start"),
                         (start + F.lit(width)).alias("bin_end"),
                         (F.col("_c") / (F.col("_n") * F.lit(width))).alias("density"))


def film_gap_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return density_histogram(film_word_gaps(spark, data_dir))


FILM_GAP_DENSITY_HISTOGRAM_SQL = f"""
WITH g AS ({FILM_WORD_GAPS_SQL}),
s AS (SELECT movie, count(gap) AS n, min(gap) AS m FROM g GROUP BY movie),
b AS (SELECT g.movie, floor((g.gap - s.m) / 0.05) AS b, count(*) AS c, any_value(s.m) AS m,
        any_value(s.n) AS n FROM g JOIN s USING (movie) GROUP BY g.movie, b)
SELECT movie, m + b * 0.05 AS bin_start, m + b * 0.05 + 0.05 AS bin_end, c / (n * 0.05) AS density
FROM b
"""


def fixed_histogram(gaps: DataFrame, width: str = "0.05", scale: int = GAP_SCALE) -> DataFrame:
    """Gaps per film in bins of ``width`` minutes from 0 that all films share.

    Gaps are rounded to ``scale`` decimals and binned as whole numbers of the
    last one, so float noise never moves a gap over an edge.
    """
    unit = 10**scale
    step = int(Decimal(width) * unit)
    at = (F.round("gap", scale).cast(f"decimal(30,{scale})") * F.lit(unit)).cast("long")
    start = ((at - F.pmod(at, F.lit(step))).cast("decimal(20,0)") / F.lit(unit)).cast("decimal(18,2)")
    return (gaps.groupBy("movie", start.alias("bin_start")).agg(F.count(F.lit(1)).alias("count"))
            .select("movie", "bin_start", (F.col("bin_start") + F.lit(Decimal(width))).cast("decimal(18,2)").alias("bin_end"),
                    "count"))


def film_gap_histogram_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of word gaps on one axis for all films."""
    return fixed_histogram(film_word_gaps(spark, data_dir))


FILM_GAP_HISTOGRAM_FIXED_SQL = f"""
WITH g AS (SELECT movie, CAST(round(round(gap, 6) * 1000000) AS BIGINT) AS micro FROM ({FILM_WORD_GAPS_SQL})),
b AS (SELECT movie, CAST(floor(micro / 50000) AS BIGINT) AS b, count(*) AS count FROM g GROUP BY 1, 2)
SELECT movie, CAST(b * 5 AS DECIMAL(18, 0)) / 100 AS bin_start, CAST(b * 5 + 5 AS DECIMAL(18, 0)) / 100 AS bin_end, count FROM b
"""


def film_gap_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return kernel_density(film_word_gaps(spark, data_dir), "movie", "gap", GRID_POINTS)


FILM_GAP_KERNEL_DENSITY_SQL = f"""
WITH g AS ({FILM_WORD_GAPS_SQL}),
s AS (SELECT movie, count(gap) AS n, stddev_samp(gap) AS sd, min(gap) AS lo, max(gap) AS hi
      FROM g GROUP BY movie HAVING count(gap) >= 2 AND stddev_samp(gap) > 0),
v AS (SELECT movie, gap, count(*) AS w FROM g GROUP BY movie, gap),
p AS (SELECT s.*, s.sd * pow(s.n, -0.2) AS h, i FROM s, range(500) r(i))
SELECT p.movie, CAST(p.i AS INTEGER) AS i, p.lo + p.i * (p.hi - p.lo) / 500 AS x,
  sum(v.w * exp(-0.5 * pow((p.lo + p.i * (p.hi - p.lo) / 500 - v.gap) / p.h, 2)))
    / (p.n * p.h * sqrt(2 * pi())) AS density
FROM p JOIN v USING (movie) GROUP BY p.movie, p.i, p.lo, p.hi, p.n, p.h
"""


def film_gap_kernel_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return kernel_density_approx(film_word_gaps(spark, data_dir), "movie", "gap", GRID_POINTS)
