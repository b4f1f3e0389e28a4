"""Neighbour lookups along ordered sequences that stay balanced under skew.

``lead``/``lag`` over ``Window.partitionBy(key)`` put each key's whole
sequence into one task.  When one key holds a large share of the rows (a bot
user, a flagship shop, a very long film) that task dominates the job.  Here a
sequence is cut into chunks along its order (for example hours of a
timestamp): neighbours are found inside each chunk, and only the first row of
every chunk travels to the previous chunk's last row, through a much smaller
table of chunk heads.  The result equals the plain window at any chunking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.relational import first_per_key

SEQ = "_seq"
CHUNK = "_chunk"


def with_sequence_key(df: DataFrame, keys: Sequence[str], chunk: Column) -> DataFrame:
    """Move the sequence key into one struct column and add the chunk column.

    A struct compares field by field with NULL equal to NULL, so NULL key
    parts group, partition and join like any other value.  A NULL chunk
    counts as chunk 0.
    """
    rest = [F.col(c) for c in df.columns if c not in keys]
    return df.select(F.struct(*[F.col(k) for k in keys]).alias(SEQ),
                     F.coalesce(chunk, F.lit(0)).alias(CHUNK), *rest)


def next_in_sequence(df: DataFrame, order: Sequence[str], carry: Sequence[str],
                     prefix: str = "next_", dedupe: Sequence[str] = ()) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column, taken from the next row.

    ``df`` must carry the columns made by :func:`with_sequence_key`; the
    chunk must not decrease along ``order`` inside a sequence, and ``order``
    columns must be non-NULL and end in a unique tie-breaker.  The last row of
    a sequence gets NULLs.  A ``_has_next`` flag tells a missing row apart
    from a next row whose carried values are NULL.  ``dedupe`` names columns
    whose repeats are copies of one row; copies are dropped inside the same
    shuffle.
    """
    return _neighbour(df, order, carry, prefix, True, dedupe)


def previous_in_sequence(df: DataFrame, order: Sequence[str], carry: Sequence[str],
                         prefix: str = "prev_", dedupe: Sequence[str] = ()) -> DataFrame:
    """Like :func:`next_in_sequence`, from the previous row (``_has_prev``)."""
    return _neighbour(df, order, carry, prefix, False, dedupe)


def _neighbour(df: DataFrame, order: Sequence[str], carry: Sequence[str],
               prefix: str, forward: bool, dedupe: Sequence[str]) -> DataFrame:
    flag = "_has_next" if forward else "_has_prev"
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    # One shuffle of the rows on (sequence, chunk); removing copies, the
    # window and the chunk edges all reuse that partitioning.  Both the window
    # and the edges need the key struct, the order and the carried columns, so
    # a caller that passes no others gets the same shuffle for both.
    parts = df.repartition(SEQ, CHUNK)
    if dedupe:
        parts = first_per_key(parts, [SEQ, CHUNK, *dedupe])
    w = Window.partitionBy(SEQ, CHUNK).orderBy(*[F.col(c) for c in order])
    shift = F.lead if forward else F.lag
    inner = parts.withColumn("_nb", shift(packed).over(w))

    # Edge rows of each chunk: the first row is what the previous chunk needs
    # when looking forward, the last row what the next chunk needs backward.
    # Only their carried values travel, and only chunks with a neighbour come
    # back, so sequences of a single chunk end here.
    edge = (F.min_by if forward else F.max_by)(packed, F.struct(*[F.col(c) for c in order]))
    edges = parts.groupBy(SEQ, CHUNK).agg(edge.alias("_edge"))
    hw = Window.partitionBy(SEQ).orderBy(F.col(CHUNK))
    edges = (edges.select(SEQ, CHUNK, shift("_edge").over(hw).alias("_cross"))
             .where(F.col("_cross").isNotNull()))

    out = (inner.join(edges, [SEQ, CHUNK], "left")
           .withColumn("_nb", F.coalesce(F.col("_nb"), F.col("_cross"))))
    return out.select(
        f"{SEQ}.*", *[c for c in df.columns if c not in (SEQ, CHUNK)],
        *[F.col(f"_nb.{c}").alias(prefix + c) for c in carry],
        F.col("_nb").isNotNull().alias(flag))
