"""Removal of passages of 100 bytes or more that occurred before, anywhere in the corpus.

Each window of 100 bytes is filed under its anchor, the run of bytes in it with the
smallest hash, so equal windows are always filed alike. Neighbouring windows mostly share
their anchor and are compared together, as one stretch: a stretch that occurred before is
repeated as a whole. Only where an anchor occurs in different surroundings are its windows
compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.storage import settled, stored

SPAN = 100  # bytes
GRAM = 40  # bytes of an anchor: longer ones recur less in other surroundings, but more are needed
SEGMENT = 1 << 18  # windows looked at together
SHARES = 2  # windows are compared in so many shares, by their hash, so that only one lies on disk
BASE = 0x9E3779B97F4A7C15
_letters = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_low = np.uint64((1 << 20) - 1)


def _powers(base: int) -> np.ndarray:
    out = np.full(SEGMENT + SPAN, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def segments(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The text's windows in turns: the first window's start and running sums from which
    the hash of any run of bytes follows."""
    values = np.frombuffer(data, dtype=np.uint8)
    for start in range(0, len(values) - SPAN + 1, SEGMENT):
        part = values[start : start + SEGMENT + SPAN - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_letters[part] * _up[: len(part)], out=sums[1:])
        yield start, sums


def run_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the runs of bytes from `start` up to `stop`."""
    return _mixed((sums[stop] - sums[start]) * _down[start])


def stretches(data: bytes) -> np.ndarray:
    """Rows of (anchor, surroundings, first, last): the windows that share an anchor, by
    their starts, and hashes of the anchor and of all bytes they cover."""
    found = []
    for offset, sums in segments(data):
        n = len(sums) - SPAN  # windows
        grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * _down[: n + SPAN - GRAM])
        least = (grams & ~_low) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= SPAN - GRAM + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = SPAN - GRAM + 1 - width
        least = np.minimum(least[: n], least[rest : rest + n])
        anchor = (least & _low).astype(np.int64)
        first = np.append(0, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
        last = np.append(first[1:] - 1, n - 1)
        anchor = anchor[first]
        shape = ((anchor - first) * 128 + last - first).astype(np.uint64)
        around = _mixed(run_hash(sums, first, last + SPAN) + shape * np.uint64(0xC2B2AE3D27D4EB4F))
        found.append(np.stack([grams[anchor].view(np.int64), around.view(np.int64), first + offset, last + offset]))
    return np.concatenate(found, axis=1) if found else np.empty((4, 0), dtype=np.int64)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), 500):
            part = frame.iloc[at : at + 500]
            rows = [stretches(_bytes(t)) for t in part["text"]]
            table = pd.DataFrame(np.concatenate(rows, axis=1).T, columns=["anchor", "around", "first", "last"])
            yield table.assign(doc_id=np.repeat(part["doc_id"].to_numpy(), [r.shape[1] for r in rows]))


def _windows(frames: Iterator[pd.DataFrame], share: int) -> Iterator[pd.DataFrame]:
    """Every window of the stretches in `open` that falls in this share, by its hash."""
    for frame in frames:
        for start in range(0, len(frame), 100):
            part, found = frame.iloc[start : start + 100], []
            for doc_id, text, wanted in zip(part["doc_id"], part["text"], part["open"]):
                needed = np.concatenate([np.arange(x["first"], x["last"] + 1) for x in wanted])
                for offset, sums in segments(_bytes(text)):
                    at = needed[(needed >= offset) & (needed < offset + len(sums) - SPAN)] - offset
                    hashes = run_hash(sums, at, at + SPAN)
                    mine = hashes % np.uint64(SHARES) == share
                    at = at[mine]
                    found.append(np.stack([hashes[mine].view(np.int64), np.full(len(at), doc_id), at + offset]))
            if found:
                yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=["window", "doc_id", "first"])


def covered(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of `length` bytes lie in a run from a start up to its stop."""
    change = np.zeros(length + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, stops, -1)
    return np.cumsum(change[:-1]) > 0


def _remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text, again in zip(frame["doc_id"], frame["text"], frame["again"]):
            data = np.frombuffer(_bytes(text), dtype=np.uint8)
            again = np.empty(0, dtype=np.int64) if again is None else np.asarray(again, dtype=np.int64)
            gone = covered(len(data), again >> 32, (again & 0xFFFFFFFF) + SPAN)
            spans = np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(np.int8)) == 1)
            kept = data[~gone].tobytes()
            rows.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).astype({"doc_id": "Int64"})


def _place() -> Column:
    """A window's document and start as one number, in the order of both. Spark finds the
    smallest number of a group without sorting, which it can't for a struct."""
    return F.col("doc_id").cast("decimal(19,0)") * F.lit(1 << 32) + F.col("first")


def judged_stretches(known: DataFrame) -> DataFrame:
    """The stretches (doc_id, first, last) that came before as a whole, and those whose
    windows must be compared one by one (`open`)."""
    found = known.mapInPandas(_stretches, "anchor long, around long, first int, last int, doc_id long")
    # equal stretches are equally long
    least = [F.min("doc_id").alias("doc_id"), F.min(_place()).alias("at"), F.min(F.col("last") - F.col("first")).alias("more")]
    firsts = found.groupBy("anchor", "around").agg(*least, F.count("*").alias("n"))
    first = (F.col("at") - F.col("doc_id").cast("decimal(19,0)") * F.lit(1 << 32)).cast("int")
    firsts = firsts.select("anchor", "around", "doc_id", first.alias("first"), (first + F.col("more")).alias("last"), "n")
    firsts = stored(firsts, "repeated-passages")
    often = firsts.filter("n > 1").select("anchor", "around", _place().alias("at"))
    again = found.join(often, ["anchor", "around"]).filter(_place() != F.col("at")).select("doc_id", "first", "last", F.lit(False).alias("open"))
    again = stored(again, "repeated-passages")
    varied = firsts.groupBy("anchor").count().filter("count > 1").select("anchor")
    unclear = firsts.join(varied, "anchor", "left_semi").select("doc_id", "first", "last", F.lit(True).alias("open"))
    return again.unionByName(unclear)


def repeated_windows(texts: DataFrame, share: int) -> DataFrame:
    """The windows of one share, of those in `open`, that came before."""
    windows = stored(texts.mapInPandas(partial(_windows, share=share), "window long, doc_id long, first int"), "repeated-passages")
    repeated = windows.groupBy("window").agg(F.min(_place()).alias("at"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return windows.join(repeated, "window").filter(_place() != F.col("at")).select("doc_id", "first", F.col("first").alias("last"))


def repeated_runs(known: DataFrame) -> DataFrame:
    """For each doc_id the runs of windows that came before, as numbers: the first start in the
    upper 32 bits, the last one in the lower.

    Every step's tables and shuffle files go before the next step starts."""
    judged = settled(lambda: judged_stretches(known), "repeated-passages")
    unclear = judged.filter("open").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("open"))
    texts = stored(known.join(unclear, "doc_id"), "repeated-passages")
    single = [settled(partial(repeated_windows, texts, share), "repeated-passages") for share in range(SHARES)]
    again = reduce(DataFrame.unionByName, single, judged.filter("NOT open").drop("open"))
    run = F.shiftleft(F.col("first").cast("long"), 32) + F.col("last")
    return again.groupBy("doc_id").agg(F.collect_list(run).alias("again"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each document (doc_id, text) without the bytes of any 100-byte string that also
    starts earlier: in a smaller doc_id, or further up in the same document.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed), kept_sha256 and kept, the
    remaining bytes in UTF-8, which may end within a character. Null texts are empty.
    Strings are judged on the texts as they came. Rows that repeat a doc_id count as the
    same place; other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    runs = settled(lambda: repeated_runs(texts.filter("doc_id IS NOT NULL")), "repeated-passages")
    shape = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return texts.join(runs, "doc_id", "left").select("doc_id", "text", "again").mapInPandas(_remove, shape)


def passages_removed(spark, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and what stays."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
