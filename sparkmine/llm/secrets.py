"""Secrets in texts: certain ones by their form, doubtful ones by what stands near them.

An assigned password, an access key id or a long hexadecimal string is reported
wherever it occurs.  A name, a bare token or an address proves little alone, so it is
reported, like a short assigned password, only if parts that complete each other (a secret, and the identity or endpoint
it opens) lie within the same stretch of a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import documents, saved
from sparkmine.llm.spans import located

ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern; reported wherever they match.  Runs are maximal, so a least length may stand in the pattern.
CERTAIN = [("assign", ASSIGN), ("access", r"AKIA[A-Z0-9]{14,}"), ("hex", r"[0-9a-f]{16,}")]
#: Shorter assigned values are doubtful, of the kind "short".
LEAST_ASSIGNED = 12
#: Kind, pattern; reported only with a complementary part near by.
DOUBTFUL = [
    ("short", ASSIGN),
    ("identity", r"""(?<![A-Za-z])(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""),
    ("key", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    ("endpoint", r"""(?<![A-Za-z])(?i:https?|s3|jdbc|postgres|postgresql|mysql|mongodb|redis|amqp)://[^\s"'<>]+"""),
]
KINDS = [kind for kind, _ in CERTAIN + DOUBTFUL]
#: Which kinds open something, and which say what.
OPENS, OPENED = ["assign", "hex", "short", "key"], ["access", "identity", "endpoint"]


def listed(spans: Column) -> Column:
    """kind:start:end of each span, by start and then kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """(doc_id, certain, linked) of every row of ``docs`` (doc_id, text): arrays of (start, kind, end).

    kind is the place of the name in KINDS, from 1; positions are code points, end
    exclusive.  A doubtful part is linked when a part of the other side starts at most
    ``reach`` code points before or after the part that opens.  A null text counts as
    empty.  Repeated rows are searched each; other columns are ignored.
    """

    def found(kinds: list[tuple[str, str]]) -> Column:
        def one(kind: str, pattern: str) -> Column:
            spans = F.col("assigned") if pattern == ASSIGN else located(F.col("text"), pattern)
            if pattern == ASSIGN:
                spans = F.filter(spans, lambda s: (F.length(F.regexp_extract(s["value"], pattern, 1)) >= LEAST_ASSIGNED) == F.lit(kind == "assign"))
            return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind) + 1).alias("kind"), s["end"].alias("end")))

        return F.concat(*(one(*k) for k in kinds))

    text = F.coalesce("text", F.lit("")).alias("text")
    rows = saved(docs.select("doc_id", text).withColumn("assigned", located(F.col("text"), ASSIGN)).select("doc_id", found(CERTAIN).alias("certain"), found(DOUBTFUL).alias("doubtful")).withColumn("row", F.monotonically_increasing_id()))
    parts = rows.filter(F.size("doubtful") > 0).select("row", F.explode(F.concat("certain", "doubtful")).alias("part"))

    def side(kinds: list[str], name: str) -> DataFrame:
        return parts.filter(F.col("part.kind").isin([KINDS.index(k) + 1 for k in kinds])).withColumnRenamed("part", name)

    # parts meet in cells of the text as long as the reach: an opening part in all that its stretch touches
    cell = lambda at: F.floor(at / reach)
    opens = side(OPENS, "a").withColumn("cell", F.explode(F.sequence(cell(F.col("a.start") - reach), cell(F.col("a.end") + reach))))
    opened = side(OPENED, "b").withColumn("cell", cell(F.col("b.start")))
    near = F.col("b.start").between(F.col("a.start") - reach, F.col("a.end") + reach)
    links = opens.join(opened, ["row", "cell"]).filter(near).select("row", F.explode(F.array("a", "b")).alias("part"))
    linked = links.filter(F.col("part.kind") > len(CERTAIN)).groupBy("row").agg(F.collect_set("part").alias("linked"))
    return rows.join(linked, "row", "left").select("doc_id", "certain", F.coalesce("linked", F.filter("certain", lambda s: F.lit(False))).alias("linked"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == KINDS.index(kind) + 1)).cast("long")
    return find_secrets(documents(spark, base_dir)).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind, _ in CERTAIN),
        F.sha2(listed(F.col("certain")), 256).alias("base_sha256"), listed(F.concat("certain", "linked")).alias("spans"),
    )
