"""Secret scan: known formats and opaque tokens, told apart by how many owners hold them.

The hash of every secret value is counted over the whole corpus by distinct
repository and owner.  One that many of them share is an example copied from
documentation; one that stays with its owner looks like a live credential.
Known formats (assigned passwords and keys, access ids, long hex strings) are
reported either way, with that mark; other opaque tokens only if they look live.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.texts import read, text_bytes, written

KINDS = ("assign", "access", "hex", "token")
TOKEN = KINDS.index("token")

# Matched against lower-cased text, which has the same offsets.
ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
OPAQUE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")

SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("hash", T.LongType())]))


def looks_random(token: bytes, min_entropy: float = 3.2) -> bool:
    """Letters and digits mixed, with at least ``min_entropy`` bits a character."""
    if token.isalpha() or not re.search(rb"[0-9]", token) or not re.search(rb"[A-Za-z]", token):
        return False
    n = len(token)
    return -sum(c / n * math.log2(c / n) for c in Counter(token).values()) >= min_entropy


def find_candidates(text: bytes) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, hash of the secret value) by start, in code points."""
    found = [(m.start(), 0, m.end(), text[m.start(2):m.end(2)]) for m in ASSIGN.finditer(text.lower())
             if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    known = list(found)
    found += [(m.start(), TOKEN, m.end(), m[0]) for m in OPAQUE.finditer(text)
              if looks_random(m[0]) and not any(s < m.end() and m.start() < e for s, _, e, _ in known)]
    if not found:
        return []
    points, at, last = {}, 0, 0
    for edge in sorted({x for s, _, e, _ in found for x in (s, e)}):
        at += len(text[last:edge].decode("utf-8", "replace"))
        points[edge] = at
        last = edge
    return [(points[s], k, points[e], xxhash.xxh64_intdigest(value) - 2**63)
            for s, k, e, value in sorted(found)]


@F.arrow_udf(SPANS)
def candidates(text: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()),
                               ("end", pa.int32()), ("hash", pa.int64())]))
    names = ("start", "kind", "end", "hash")
    return pa.array([[dict(zip(names, c)) for c in find_candidates(t)]
                     for t in text_bytes(text)], kind)


def find_secrets(docs: DataFrame, *, text: str = "text", repository: str = "source",
                 owner: str = "source", max_owners: int = 3, keep_text: bool = True) -> DataFrame:
    """Add ``secret_spans``, an array of (start, kind, end, hash, example) sorted by start, then kind.

    ``example`` marks a secret whose value more than ``max_owners`` distinct
    repositories or owners have; NULL counts as one of each.  Opaque tokens
    with that mark are left out.  A NULL or empty text has no spans.  Rows are
    told apart by a number written with them, so repeated rows and ids are
    fine, and columns may have any name; one named ``secret_spans`` is
    replaced.  ``keep_text=False`` drops the text early, for callers that need
    the spans alone.
    """
    kept = [c for c in docs.columns if c != "secret_spans" and (keep_text or c != text)]
    who = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (repository, owner)]
    found = written(docs.select(
        F.monotonically_increasing_id().alias("number"), F.struct(*kept).alias("row"), who[0].alias("repository"),
        who[1].alias("owner"), candidates(F.col(text)).alias("spans")), "secret-candidates")
    some = found.where(F.size("spans") > 0)
    values = some.select("number", "repository", "owner", F.explode("spans.hash").alias("hash"))
    copied = (values.select("hash", "repository", "owner").distinct()
              .groupBy("hash").agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))
              .where((F.col("repositories") > max_owners) | (F.col("owners") > max_owners)).select("hash"))
    examples = values.join(copied, "hash", "left_semi").groupBy("number").agg(F.collect_set("hash").alias("examples"))

    def marked(example: Callable[[Column], Column]) -> Column:
        return F.transform("spans", lambda s: F.struct(*(s[c].alias(c) for c in ("start", "kind", "end", "hash")),
                                                       example(s).alias("example")))

    judged = marked(lambda s: F.coalesce(F.array_contains("examples", s["hash"]), F.lit(False)))
    judged = F.filter(judged, lambda s: (s["kind"] != TOKEN) | ~s["example"])
    return (found.where(F.size("spans") == 0).select("row.*", marked(lambda s: F.lit(False)).alias("secret_spans"))
            .unionByName(some.join(examples, "number", "left").select("row.*", judged.alias("secret_spans"))))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"),
        s["end"].cast("string"))), ",")


def mask(text: str, spans: list[tuple[int, int]], by: str) -> str:
    out, last = [], 0
    for start, end in sorted(spans):
        if start >= last:
            out += [text[last:start], by]
        last = max(last, end)
    return "".join([*out, text[last:]])


def mask_secrets(docs: DataFrame, *, text: str = "text", by: str = "[secret]") -> DataFrame:
    """Replace every span of ``secret_spans`` that is no example (overlapping ones together) in the text."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t if not s or t is None else
                         mask(t, [(x["start"], x["end"]) for x in s if not x["example"]], by)
                         for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    return docs.withColumn(text, F.when(F.size("secret_spans") > 0, masked(
        F.col(text), F.col("secret_spans"))).otherwise(F.col(text)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secret spans of every document; a document's source is its repository and owner."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    found = find_secrets(docs, keep_text=False)
    count = lambda kind: F.size(F.filter(
        "secret_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("secret_spans", lambda s: s["kind"] != TOKEN)
    return found.select("doc_id", *map(count, KINDS[:3]),
                        F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("secret_spans")).alias("spans"), count("token"),
                        F.size(F.filter("secret_spans", lambda s: s["example"])).cast("long").alias("n_examples"))
