"""Exact deduplication by deterministic block naming.

Every text is cut into blocks of a fixed size. Distinct blocks are sorted and get
integer names; then adjacent names are paired and the distinct pairs named in
turn, level by level, until a text is left with one name. Two texts get the same
last name exactly when they are equal, whatever any hash function does. All of it
is joins and aggregates over Spark columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.storage import stored

SPACE = "[\\x20\\x09-\\x0D]+"
NAME_RANGES = 1 << 16


def _named(parts: DataFrame, columns: list[str]) -> DataFrame:
    """Each distinct value of `columns` with an integer name of its own.

    Values are dealt to ranges and numbered in sorted order within each, so the
    names are the same in every run and no task sorts more than one range.
    """
    within = Window.partitionBy("range").orderBy(*columns)
    dealt = parts.select(*columns).distinct().withColumn("range", F.pmod(F.xxhash64(*columns), F.lit(NAME_RANGES)))
    return dealt.select(*columns, (F.row_number().over(within) * NAME_RANGES + F.col("range")).alias("name"))


def text_identities(texts: DataFrame, block: int = 2048) -> DataFrame:
    """One identity (level, name) per row of `texts` (columns `row`, unique, and
    `text`, not null): equal for equal texts, different for different ones."""
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(cut)
    parts = texts.select("row", F.size(blocks).alias("n"), F.posexplode(blocks).alias("i", "part"))
    level = stored(parts.join(_named(parts, ["part"]), "part").select("row", "n", "i", "name"), "exact-copies")
    depth, done = 0, None
    while True:
        whole = level.filter("n = 1").select("row", F.lit(depth).alias("level"), "name")
        done = whole if done is None else done.unionByName(whole)
        rest = level.filter("n > 1")
        if rest.isEmpty():
            return done
        depth += 1
        side = lambda k: F.max(F.when(F.col("i") % 2 == k, F.col("name")))
        pairs = rest.groupBy("row", F.ceil(F.col("n") / 2).alias("n"), F.floor(F.col("i") / 2).alias("i")).agg(
            side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right")
        )
        named = pairs.join(_named(pairs, ["left", "right"]), ["left", "right"])
        level = stored(named.select("row", "n", "i", "name"), "exact-copies")


def exact_copies(documents: DataFrame, block: int = 2048) -> DataFrame:
    """Which documents are equal once white space is deleted, and which one stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text without
    white space). Of equal texts the row with the most code points in its original
    text stays, then the smallest doc_id. Null counts as empty, and all empty texts
    are equal. Rows that repeat both doc_id and text count as one document; other
    columns are ignored.

    A text whose length and opening are its own needs no further names. Only the
    others are cut up, so most text never leaves the task that reads it.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, "")
    clean = documents.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"), text.alias("text"))
    digest = F.sha2(F.col("text"), 256)
    keyed = clean.withColumn("text_sha256", digest).withColumn("row", F.concat_ws(":", "doc_id", "text_sha256"))
    rows = stored(
        keyed.groupBy("row", "doc_id", "text_sha256").agg(
            F.max("n_chars").alias("n_chars"),
            F.first(F.length("text")).alias("length"),
            F.first(F.substring("text", 1, 64)).alias("opening"),
        ),
        "exact-copies",
    )
    shared = rows.groupBy("length", "opening").count().filter("count > 1")
    open_rows = stored(rows.join(shared, ["length", "opening"], "left_semi").select("row"), "exact-copies")
    texts = keyed.select("row", "text").join(open_rows, "row", "left_semi").dropDuplicates(["row"])
    members = stored(rows.join(text_identities(texts, block), "row", "left"), "exact-copies")

    alone = members.filter("name is null").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    together = members.filter("name is not null")
    groups = together.groupBy("level", "name").agg(
        F.max_by("doc_id", F.struct("n_chars", -F.col("doc_id"))).alias("keep_id"), F.count("*").alias("group_size")
    )
    joined = together.join(groups, ["level", "name"]).select("doc_id", "keep_id", "group_size", "text_sha256")
    return alone.unionByName(joined).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark, data_dir: str) -> DataFrame:
    """The copies among all documents, compared without white space."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))


DOCUMENT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS kept,
       sha256(bare) AS text_sha256
FROM texts
"""
