"""Mixing the documents of several sources to target weights.

Each source is dealt into blocks of equal size. A block's release time and deadline
follow from its number and its source's weight, and the released block with the
earliest deadline comes next. The schedule is worked out in frames, in which every source
has a whole number of blocks. What rounding leaves a source short of, or ahead by, counts
in the next frame, so a source is less than two blocks off its target share at any time,
however long the mixture. When a source runs out, the weights of the others are scaled
up and a new frame begins; no document is dropped or repeated.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.storage import stored

BLOCK = 100_000  # characters
SHARDS = 1024  # of each source, so that no task holds a whole source


def parts_of_frame(weights: Mapping[str, float], frame: int, owed: dict[str, float] | None = None) -> dict[str, int]:
    """Weights as whole parts of the next frame.

    `owed` holds what each source is short of from earlier frames, and is brought up to
    date. Parts left by rounding down go to those that would soonest be a whole part short."""
    owed = {} if owed is None else owed
    total = sum(weights.values())
    exact = {s: w / total * frame for s, w in weights.items()}
    parts = {s: int(x) for s, x in exact.items()}
    short = {s: owed.get(s, 0.0) + exact[s] - parts[s] for s in exact}
    soonest = lambda s: (short[s] <= 0, (1 - short[s]) / max(exact[s] - parts[s], 1e-12), s)
    for s in sorted(exact, key=soonest)[: frame - sum(parts.values())]:
        parts[s] += 1
        short[s] -= 1
    owed.update(short)
    return parts


def frame_slots(parts: Mapping[str, int]) -> dict[str, np.ndarray]:
    """The slots that each source's blocks get within one frame.

    Block j of a source with p parts of a frame of F slots is released at j*F/p,
    rounded down, and due at (j+1)*F/p, rounded up."""
    frame = sum(parts.values())
    later = [(0, s, 0) for s, p in parts.items() if p]  # release, source, block
    heapq.heapify(later)
    ready: list[tuple[int, str, int]] = []  # deadline, source, block
    slots: dict[str, list[int]] = {s: [] for s in parts}
    for slot in range(frame):
        while later and later[0][0] <= slot:
            _, s, j = heapq.heappop(later)
            heapq.heappush(ready, (-(-(j + 1) * frame // parts[s]), s, j))
        due, s, j = heapq.heappop(ready)
        assert slot < due, "a block missed its deadline"
        slots[s].append(slot)
        if j + 1 < parts[s]:
            heapq.heappush(later, ((j + 1) * frame // parts[s], s, j + 1))
    return {s: np.array(x, dtype=np.int64) for s, x in slots.items()}


@lru_cache(4096)
def _slots_of(parts: tuple[int, ...]) -> list[np.ndarray]:
    return list(frame_slots(dict(enumerate(parts))).values())


@dataclass
class Phase:
    """The time between one source's end and the next."""

    start: int  # slot
    sources: list[str]
    first: dict[str, int]  # block of each source
    before: np.ndarray  # blocks of each source before each frame, and after the last


@dataclass
class Schedule:
    frame: int
    phases: list[Phase] = field(default_factory=list)

    def slots(self, source: str, blocks: np.ndarray) -> np.ndarray:
        phases = [p for p in self.phases if source in p.first]
        which = np.searchsorted([p.first[source] for p in phases], blocks, side="right") - 1
        out = np.empty(len(blocks), dtype=np.int64)
        for k in np.unique(which):
            phase, at = phases[k], np.flatnonzero(which == k)
            column = phase.sources.index(source)
            before, numbers = phase.before[:, column], blocks[at] - phase.first[source]
            turns = np.searchsorted(before, numbers, side="right") - 1
            for turn in np.unique(turns):
                same = turns == turn
                within = _slots_of(tuple((phase.before[turn + 1] - phase.before[turn]).tolist()))[column]
                out[at[same]] = phase.start + turn * self.frame + within[numbers[same] - before[turn]]
        return out


def plan(blocks: Mapping[str, int], weights: Mapping[str, float], frame: int = 1024) -> Schedule:
    """The schedule for sources with so many blocks each. It holds one number for each
    source and frame."""
    left, done, start = {s: n for s, n in blocks.items() if n > 0}, dict.fromkeys(blocks, 0), 0
    schedule = Schedule(frame)
    while left:
        sources, owed = list(left), {}
        shares, ends = {s: weights[s] for s in sources}, np.array(list(left.values()))
        before = [np.zeros(len(sources), dtype=np.int64)]
        while (before[-1] < ends).all():
            before.append(before[-1] + np.array(list(parts_of_frame(shares, frame, owed).values())))
        within = _slots_of(tuple((before[-1] - before[-2]).tolist()))
        length = 1 + min(int(within[i][ends[i] - before[-2][i] - 1]) for i in np.flatnonzero(before[-1] >= ends))
        schedule.phases.append(Phase(start, sources, {s: done[s] for s in sources}, np.array(before)))
        for i, s in enumerate(sources):
            used = int(before[-2][i] + np.searchsorted(within[i], length))
            done[s] += used
            left[s] -= used
            if not left[s]:
                del left[s]
        start += (len(before) - 2) * frame + length
    return schedule


def smoothed_weights(sizes: Mapping[str, int], power: float = 0.7) -> dict[str, float]:
    """Weights between equal shares (power 0) and the sources' sizes (power 1)."""
    return {s: max(1, n) ** power for s, n in sizes.items()}


def schedule_documents(
    documents: DataFrame, weights: Mapping[str, float] | None = None, size=None, block: int = BLOCK
) -> DataFrame:
    """Each row of `documents`, as a struct `document`, with its place in the mixture.

    Adds source (null counts as ''), block (number within its source), start
    (characters of the source before it) and slot (when the block is due to be read).
    `size` is the column that measures a document, by default the text's length.
    `weights` gives each source's target weight; by default the sources' sizes to the
    power 0.7. A source that `weights` doesn't name gets the smallest weight in it.
    Documents come in an order that a hash of doc_id fixes. Repeated rows stay.
    """
    size = F.coalesce(F.length("text") if size is None else size, F.lit(0)).cast("long")
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    order = F.xxhash64("doc_id")
    rows = documents.select(F.struct("*").alias("document"), source.alias("source"), size.alias("size"), order.alias("order"))
    rows = rows.withColumn("shard", F.pmod("order", F.lit(SHARDS)))
    shards = stored(rows.groupBy("source", "shard").agg(F.sum("size").alias("size")), "mixing")
    # one row per source
    sizes = {r["source"]: r["size"] for r in shards.groupBy("source").agg(F.sum("size").alias("size")).toLocalIterator()}
    wanted = smoothed_weights(sizes) if weights is None else {s: weights.get(s, min(weights.values())) for s in sizes}
    schedule = plan({s: n // block + 1 for s, n in sizes.items()}, wanted)

    @F.pandas_udf("long")
    def slot(source: pd.Series, number: pd.Series) -> pd.Series:
        out = np.empty(len(source), dtype=np.int64)
        for s, at in source.groupby(source).indices.items():
            out[at] = schedule.slots(s, number.to_numpy()[at])
        return pd.Series(out)

    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("source", "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "shard").orderBy("order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("base") + F.sum("size").over(inside) - F.col("size")
    placed = rows.join(bases, ["source", "shard"]).withColumn("start", start).withColumn("block", F.floor(F.col("start") / block))
    return placed.select("document", "source", "block", "start", slot("source", "block").alias("slot"))


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None, block: int = BLOCK) -> DataFrame:
    """`documents` in the order of the mixture: partition by partition, and so file by
    file once written, every stretch holds the sources at their target weights."""
    placed = schedule_documents(documents, weights, block=block)
    order = ["slot", "source", "start"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("document.*")


def source_mixture(spark, data_dir: str) -> DataFrame:
    """When each document is read if the sources are mixed to smoothed weights."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    narrow = documents.select("doc_id", "source", F.length("text").alias("size"))
    placed = schedule_documents(narrow, size=F.col("size"))
    return placed.select(
        "document.doc_id", "source", F.coalesce("document.size", F.lit(0)).cast("long").alias("n_chars"), "block", "start", "slot"
    )
