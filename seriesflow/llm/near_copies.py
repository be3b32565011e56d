"""Near-duplicate documents by SetSketch registers over word shingles.

A register holds the logarithm, rounded down, of the smallest of a set's exponentially
distributed hash values. Two sketches merge by taking the larger registers, and the
share of equal, larger and smaller registers tells by maximum likelihood how similar two
sets are. Bands of registers bring similar documents together; likely pairs are then
confirmed on their full shingle sets.

A group of near copies is never expanded into pairs. Its members are first compared with
the group's most typical document. Only what stays apart is compared further, and only
where the shingles that a document shares with any other leave room for a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from seriesflow.llm.components import connected_components
from seriesflow.llm.storage import settled, stored

WORDS = 5
REGISTERS = 128
BAND = 4  # registers of 16 bits, so that a band is one 64-bit number
BASE, RATE = 1.001, 20.0
REMEMBERED = 1 << 17  # words; rarer ones cost less to hash again than to hold in every task
LEAST = 0.85  # similarity of a link, unless another is asked for

_random = np.random.default_rng(20)
_TIMES = _random.integers(0, 1 << 63, (REGISTERS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _random.integers(0, 1 << 63, (REGISTERS, 1), dtype=np.uint64)
_PLACES = _random.integers(0, 1 << 63, WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordCodes(dict):
    """A 64-bit hash for each word; up to REMEMBERED of them are held."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code


def shingles(text: str | None, codes: WordCodes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words, A-Z in lower case. Fewer words
    are one run; no words give an empty set."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    coded = np.fromiter(map(codes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(WORDS, len(words))
    runs = np.full(len(words) - width + 1, _PLACES[WORDS] * np.uint64(width), dtype=np.uint64)
    for i in range(width):
        runs += coded[i : i + len(runs)] * _PLACES[i]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs * np.uint64(0xD6E8FEB86659FD93))


def registers(runs: np.ndarray) -> np.ndarray:
    """The SetSketch of a set that is not empty."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(runs), 2048):
        smallest = np.minimum(smallest, (runs[at : at + 2048] * _TIMES + _PLUS).min(axis=1))
    value = -np.log1p(-(smallest.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535).astype("<u2")


def plausible(
    a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float = LEAST, doubt: float = 12.0
) -> np.ndarray:
    """Whether rows of registers could come from sets of these sizes with at least this
    similarity: whether the likelihood there is within exp(-`doubt`) of its maximum."""
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = REGISTERS - more - less
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)

    def likelihood(j: np.ndarray) -> np.ndarray:
        # the union's smallest value lies in one set alone with these chances
        only_a, only_b = np.maximum(u - v * j, 1e-9), np.maximum(v - u * j, 1e-9)
        return more * np.log(only_a) + less * np.log(only_b) + same * np.log(np.maximum(j, 1e-9))

    most = np.minimum(u / v, v / u)  # the similarity when one set holds the other
    least = np.minimum(similarity, most)
    steps = np.linspace(0.0, 1.0, 101)[:, None]
    high = likelihood(least + steps * (most - least)).max(axis=0)
    return (most >= similarity - 1e-9) & (high >= likelihood(steps * least).max(axis=0) - doubt)


def _sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    codes = WordCodes()
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            runs = shingles(text, codes)
            sketch = registers(runs).tobytes() if len(runs) else None
            rows.append((doc_id, len(runs), hashlib.md5(runs.tobytes()).digest(), sketch))
        yield pd.DataFrame(rows, columns=["doc_id", "n", "same", "sketch"]).astype({"doc_id": "Int64"})


def _sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    codes = WordCodes()
    for frame in frames:
        yield pd.DataFrame({"id": frame["doc_id"], "runs": [shingles(t, codes).view(np.int64) for t in frame["text"]]})


def _bands(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    n = REGISTERS // BAND
    for frame in frames:
        keys = np.frombuffer(b"".join(frame["sketch"]), dtype="<i8")
        yield pd.DataFrame({"band": np.tile(np.arange(n), len(frame)), "key": keys, "id": np.repeat(frame["id"].to_numpy(), n)})


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) that are links: likely by their registers, then certain by their
    shingles."""

    @F.pandas_udf(BooleanType())
    def likely(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), dtype="<u2").reshape(-1, REGISTERS) for s in (a, b))
        return pd.Series(plausible(x, y, n_a.to_numpy(dtype=float), n_b.to_numpy(dtype=float), similarity))

    side = lambda t, k: t.select([F.col(c).alias(k if c == "id" else f"{c}_{k}") for c in t.columns])
    known = classes.select("id", "n", "sketch")
    sketched = pairs.select("a", "b").distinct().join(side(known, "a"), "a").join(side(known, "b"), "b")
    close = sketched.filter(likely("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b", "n_a", "n_b")
    both = close.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    return both.filter(100 * shared >= round(100 * similarity) * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def near_copies(documents: DataFrame, similarity: float = LEAST) -> DataFrame:
    """The near copies among `documents` (doc_id, text).

    Returns doc_id, n_shingles (distinct runs of five words), component_id (the smallest
    doc_id that links lead to, itself included) and kept (whether that is the document
    itself). Two documents are linked if the runs they share are at least `similarity`, in
    whole hundredths and from 0.8 up, of all their runs. A null text, or one without words, is linked with nothing. Repeated rows are returned as
    often as they come; other columns are ignored.
    """
    if not 0.8 <= similarity <= 1 or abs(100 * similarity - round(100 * similarity)) > 1e-9:
        raise ValueError("similarity must be in whole hundredths from 0.8 to 1")
    return settled(lambda: _near_copies(documents, similarity), "near-copies")


def _near_copies(documents: DataFrame, similarity: float) -> DataFrame:
    texts = documents.select("doc_id", "text")
    docs = stored(texts.mapInPandas(_sketch, "doc_id long, n long, same binary, sketch binary"), "near-copies")
    # equal sets are one class, named by its smallest doc_id
    filled = docs.filter("n > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("same").agg(F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    classes = stored(classes, "near-copies")

    banded = classes.select("id", "sketch").mapInPandas(_bands, "band int, key long, id long")
    counts = banded.groupBy("band", "key").agg(F.count("*").alias("size")).filter("size > 1")
    members = stored(banded.join(counts, ["band", "key"]), "near-copies")
    weight = members.groupBy("id").agg(F.sum("size").alias("weight"))
    weight = stored(weight, "near-copies")
    sets = stored(texts.join(weight.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").mapInPandas(_sets, "id long, runs array<long>"), "near-copies")
    sets = sets.dropDuplicates(["id"])

    hubs = members.join(weight, "id").groupBy("band", "key").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("b"))
    stars = members.join(hubs, ["band", "key"]).filter("id <> b").select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))
    links = stored(_confirmed(stars, classes, sets, similarity), "near-copies")
    groups = connected_components(links)

    # what a document shares with no other can't be part of a link
    own = sets.select("id", F.explode("runs").alias("run")).groupBy("run").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    own = own.filter("n = 1").groupBy("id").agg(F.count("*").alias("own"))
    sized = members.join(classes.select("id", "n"), "id").join(own, "id", "left").join(groups, "id", "left")
    sized = sized.select("band", "key", "id", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("shared"), F.coalesce("component", "id").alias("component"))
    sized = stored(sized.filter(100 * F.col("shared") >= round(100 * similarity) * F.col("n")), "near-copies")
    main = sized.groupBy("band", "key", "component").count().groupBy("band", "key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")
    )
    apart = sized.join(main.filter("parts > 1"), ["band", "key"]).filter("component <> main").drop("main", "parts")
    left, right = apart.alias("l"), sized.alias("r")
    most = F.least("l.shared", "r.shared")
    room = 100 * most >= round(100 * similarity) * (F.col("l.n") + F.col("r.n") - most)
    same_band = (F.col("l.band") == F.col("r.band")) & (F.col("l.key") == F.col("r.key"))
    rest = left.join(right, same_band & (F.col("l.component") != F.col("r.component")) & room)
    rest = rest.select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"))
    links = links.unionByName(_confirmed(rest, classes, sets, similarity))

    named = classes.select("same", "id").join(connected_components(links), "id", "left").select("same", F.coalesce("component", "id").alias("component_id"))
    found = docs.join(named, "same", "left").withColumn("component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return found.select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def near_copy_groups(spark, data_dir: str) -> DataFrame:
    """The groups of near copies among all documents."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), similarity=0.85)
