"""Web archives (WARC): writing pages as records and reading records back.

A reader cannot trust the mark that opens a record, because a payload may hold the
same bytes. So tasks read splits of an archive in parallel and emit, for every mark,
the offset at which the next record would start. From the start of the file, jumping
along these offsets reaches the true records only; marks inside payloads are never
reached. Offsets are first followed within a split, so that the jumps between splits
take as many rounds as the logarithm of the splits in the longest file.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.llm.storage import stored
from seriesflow.session import work_dir

MARK = "WARC/1.0\r\n"
END = "\r\n\r\n"
FIELDS = ("warc-type", "warc-record-id", "warc-refers-to", "warc-target-uri", "warc-payload-digest")
PIECE = "file string, split long, place long, size long, next long, head long, " + ", ".join(
    f"`{f}` string" for f in (*FIELDS, "http-length", "payload_digest")
) + ", payload_bytes long"
CELL = 1 << 20  # bytes of a file within which pieces are matched to records
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100) -> None:
    """Writes one record per row of `pages` (page_id, url, html) to archives in `path`.

    Of rows with equal payloads of at least `least_bytes` bytes, the one with the
    smallest page_id is written as a response; the others are revisits that refer
    to it and carry no payload. A null payload is empty; a null page_id is written as
    an empty id and never referred to unless its whole group has none.
    """
    html = F.coalesce("html", F.lit(""))
    size = F.octet_length(html).cast("string")
    rows = pages.select("page_id", "url", html.alias("html"), size.alias("size"), F.sha2(html, 256).alias("digest"))
    groups = rows.filter(F.col("size").cast("long") >= least_bytes).groupBy("digest")
    first = stored(groups.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "archives")
    rows = rows.join(first, "digest", "left")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    field = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), field("Content-Length", F.col("size")), F.lit("\r\n")
    )
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html")))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), "[\\x00-\\x20\\x7F]+", "%20")
    refers = F.concat(field("WARC-Refers-To", name("first")), field("WARC-Profile", F.lit(REVISIT)))
    record = F.concat(
        F.lit(MARK),
        field("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", name("page_id")),
        F.when(again, refers).otherwise(F.lit("")),
        field("WARC-Target-URI", uri),
        field("WARC-Date", F.lit(date)),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[:200])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, mark, v in pairs if mark}


def _payload(block: bytes, found: dict[str, str]) -> tuple[bytes, str | None]:
    """The payload of a record's block, and the length its HTTP header states."""
    if not found.get("content-type", "").startswith("application/http"):
        return block, None
    head, _, body = block.partition(END.encode())
    return body, _fields(head).get("content-length")


def _describe(piece: bytes) -> dict:
    """What follows a mark: where the next record would start, counted from the
    mark, and the payload's digest if the whole record lies in this piece."""
    head, end, _ = piece.partition(END.encode())
    found = _fields(head) if end else {}
    length = found.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 16):
        return {"next": None}
    start = len(head) + 4
    stop = start + int(length)
    out = {"next": len(MARK) + stop + 4, "head": start} | {f: found.get(f) for f in FIELDS}
    if stop <= len(piece):
        payload, stated = _payload(piece[start:stop], found)
        out |= {"http-length": stated, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
    return out


def _scan(batches: Iterator[pa.RecordBatch], keep: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Describes the text between marks, with its place within its split."""
    at, place = None, 0
    for batch in batches:
        rows = []
        for file, split, value in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (file, split) != at:
                at, place = (file, split), 0
            row = {"file": file, "split": split, "place": place, "size": len(value) + len(MARK)}
            rows.append(row | ({"value": value} if keep else _describe(value)))
            place += len(value) + len(MARK)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _pieces(spark: SparkSession, path: str, keep: bool = False) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kind = StructType.fromDDL("file string, split long, place long, size long, value binary" if keep else PIECE)
    # the file path and split start come with every row; rows keep their order in the file
    text = spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.col("value").cast("binary")
    )
    return text.mapInArrow(partial(_scan, keep=keep, schema=to_arrow_schema(kind)), kind)


def _follow(frame: pd.DataFrame, mark: bool) -> pd.DataFrame:
    """Follows the successor offsets within one split.

    With `mark`, keeps the rows reached from those entered. Without it, returns for
    every row the first offset that leaves the split."""
    frame = frame.sort_values("offset", ignore_index=True)
    offsets, ahead = frame["offset"].to_numpy(), frame["next"].fillna(-1).to_numpy(dtype=np.int64)
    to = np.searchsorted(offsets, ahead)
    inside = (to < len(offsets)) & (offsets[np.minimum(to, len(offsets) - 1)] == ahead)
    if mark:
        reached = frame["entered"].to_numpy(dtype=bool).copy()
        for i in range(len(reached)):
            if reached[i] and inside[i]:
                reached[to[i]] = True
        return frame[reached].drop(columns="entered")
    for i in range(len(ahead) - 1, -1, -1):
        if inside[i]:
            ahead[i] = ahead[to[i]]
    return pd.DataFrame({"file": frame["file"], "offset": offsets, "next": ahead})


def _entries(candidates: DataFrame, splits: int) -> DataFrame:
    """The offsets at which the chain from each file's start enters a split."""
    exits = candidates.select("file", "split", "offset", "next").groupBy("file", "split").applyInPandas(
        lambda frame: _follow(frame, mark=False), "file string, offset long, next long"
    )
    exits = stored(exits, "archives")
    targets = exits.select("file", F.col("next").alias("offset")).distinct()
    jumps = exits.join(targets, ["file", "offset"], "left_semi").unionByName(exits.filter("offset = 0")).distinct()
    jumps = stored(jumps, "archives")
    reached = jumps.filter("offset = 0").select("file", "offset")
    hop = lambda left: left.join(jumps.withColumnRenamed("next", "far"), ["file", "offset"])
    for _ in range(max(0, (splits - 1).bit_length())):
        further = hop(reached).select("file", F.col("far").alias("offset"))
        reached = stored(reached.unionByName(further).distinct(), "archives")
        twice = jumps.alias("a").join(jumps.alias("b"), (F.col("a.file") == F.col("b.file")) & (F.col("a.next") == F.col("b.offset")))
        jumps = stored(twice.select("a.file", "a.offset", "b.next"), "archives")
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the uncompressed archives in `path`, one row each: file, offset,
    record_type, record_id, refers_to, target_uri, payload_bytes and payload_digest
    (SHA-256).

    A revisit has the length and digest that its header states for the payload it
    refers to. An archive that breaks off is read up to the last whole header.
    """
    pieces = stored(_pieces(spark, path), "archives")
    # absolute offsets: splits of a file lie end to end; the first piece of a file has no mark before it
    sizes = pieces.groupBy("file", "split").agg(F.sum("size").alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file", "split", (F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) - len(MARK)).alias("base"))
    placed = pieces.join(bases, ["file", "split"]).withColumn("offset", F.col("base") + F.col("place"))
    candidates = stored(
        placed.filter("next IS NOT NULL AND offset >= 0").withColumn("next", F.col("offset") + F.col("next")), "archives"
    )
    most = sizes.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    entries = _entries(candidates, most).withColumn("entered", F.lit(True))
    entered = candidates.join(entries, ["file", "offset"], "left").fillna(False, ["entered"])
    shape = entered.select([c for c in entered.columns if c != "entered"]).schema
    records = stored(entered.groupBy("file", "split").applyInPandas(lambda frame: _follow(frame, mark=True), shape), "archives")

    broken = records.filter("payload_digest IS NULL").select("file", "offset", "next", "head")
    if not broken.isEmpty():  # a payload with marks in it: put its pieces together
        cell = lambda c: F.floor(F.col(c) / CELL)
        broken = broken.withColumn("cell", F.explode(F.sequence(cell("offset"), cell("next"))))
        inside = placed.select("file", "split", "place", F.col("offset").alias("at"), cell("offset").alias("cell"))
        inside = inside.join(broken, ["file", "cell"]).drop("cell")
        inside = stored(inside.filter("at >= offset AND at < next"), "archives")
        parts = _pieces(spark, path, keep=True).drop("size").join(inside, ["file", "split", "place"])
        whole = parts.groupBy("file", "offset", "next").applyInPandas(
            _join_parts, "file string, offset long, `http-length` string, payload_bytes long, payload_digest string"
        )
        lost = ["http-length", "payload_bytes", "payload_digest"]
        mended = records.filter("payload_digest IS NULL").drop(*lost).join(whole, ["file", "offset"])
        records = records.filter("payload_digest IS NOT NULL").unionByName(mended)

    again = F.col("warc-type") == "revisit"
    stated = F.regexp_extract("warc-payload-digest", "^sha256:([0-9a-f]{64})$", 1)
    return records.select(
        "file",
        "offset",
        F.col("warc-type").alias("record_type"),
        F.col("warc-record-id").alias("record_id"),
        F.col("warc-refers-to").alias("refers_to"),
        F.col("warc-target-uri").alias("target_uri"),
        F.when(again, F.expr("try_cast(`http-length` AS long)")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(again, stated).otherwise(F.col("payload_digest")).alias("payload_digest"),
    )


def _join_parts(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("at")
    record = MARK.encode().join(frame["value"])
    head, _, rest = record.partition(END.encode())
    found = _fields(head)
    payload, stated = _payload(rest[: int(found["content-length"])], found)
    return pd.DataFrame({
        "file": frame["file"].iloc[:1], "offset": frame["offset"].iloc[:1], "http-length": [stated],
        "payload_bytes": [len(payload)], "payload_digest": [hashlib.sha256(payload).hexdigest()],
    })


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and returns what the archives hold, per page."""
    path = f"{work_dir(spark, 'archives')}/warc"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '^<urn:page:(-?[0-9]+)>$', 1) AS long)")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, octet_length(encode(coalesce(html, ''))) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN first_id END AS refers_to
FROM firsts
"""
