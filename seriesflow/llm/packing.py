"""Best-fit packing of tokenized documents into sequences of a fixed length.

Every partition packs its own pieces best-fit and closes the sequences that are
nearly full. What is left underfull travels up a tree: each node takes the open
sequences of its children as whole items and packs them best-fit again. Only
narrow rows (ids, lengths, positions) move, never token ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.storage import stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
LAYOUT = PIECES + ", sequence_id long, offset long, open boolean, node long"


MARKS = ".,;:!?*%$#&|"


class WordTokenizer:
    """Token ids of whole texts, looked up word by word.

    The vocabulary drops white space and never joins characters across it, so
    the ids of a text are the ids of its words in turn. Words seen before are
    looked up; a new word made of plain letters and closing punctuation is put
    together from its two parts, as the vocabulary splits it there anyway. The
    lookup is emptied when it holds `memory` words.
    """

    def __init__(self, definition: str, memory: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = Tokenizer(self.tokenizer.model)  # for lower-case letters, which need no preparation
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.memory = memory

    def _learn(self, known: dict[str, bytes], words: list[str], tokenizer) -> None:
        for word, coded in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            known[word] = np.array(coded.ids, dtype="<u4").tobytes()

    def _add(self, words: list[str]) -> None:
        split, whole = [], []
        for word in words:
            stem = word.rstrip(MARKS)
            if stem.isascii() and stem.isalpha():
                split.append((word, stem.lower(), word[len(stem) :]))
            else:
                whole.append(word)
        self._learn(self.words, whole, self.tokenizer)
        self._learn(self.parts, list({x[1] for x in split}.difference(self.parts)), self.letters)
        self._learn(self.parts, list({x[2] for x in split}.difference(self.parts)), self.tokenizer)
        for word, stem, marks in split:
            self.words[word] = self.parts[stem] + self.parts[marks]

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.words) > self.memory:
            self.words, self.parts = {}, {}
        self._add(list(set().union(*split).difference(self.words)))
        look = self.words.__getitem__
        return [b"".join(map(look, words)) for words in split]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks know earlier words."""
    return WordTokenizer(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default the word vocabulary in the
    folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def _cut(frames: Iterator[pd.DataFrame], definition: str, capacity: int, end_id: int, keep_ids: bool):
    tokenizer = word_tokenizer(definition)
    end = np.array([end_id], dtype="<u4").tobytes()
    for frame in frames:
        rows = []
        for at in range(0, len(frame), 256):
            part = frame.iloc[at : at + 256]
            coded = tokenizer.ids([t or "" for t in part["text"]])
            for doc_id, ids in zip(part["doc_id"], coded):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own), *([own] if keep_ids else [])))
        names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
        yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})


def token_pieces(
    documents: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """One row per piece of at most `capacity` tokens of each document.

    A document is its token ids followed by `end_id`; a null or empty text is
    `end_id` alone. Only documents longer than `capacity` are cut. With
    `keep_ids` the ids come along as little-endian unsigned 32-bit integers.
    """
    schema = PIECES + (", ids binary" if keep_ids else "")
    cut = partial(_cut, definition=definition, capacity=capacity, end_id=end_id, keep_ids=keep_ids)
    return documents.select("doc_id", "text").mapInPandas(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item; longest items first, each into the
    fullest bin that still holds it."""
    bins = np.zeros(len(lengths), dtype=np.int64)
    offsets = np.zeros(len(lengths), dtype=np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    free = 0  # bit r is set while a bin has r tokens free
    count = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            chosen = waiting[room].pop()
            if not waiting[room]:
                free ^= 1 << room
        else:
            room, chosen = capacity, count
            count += 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > size:
            waiting[room - size].append(chosen)
            free |= 1 << (room - size)
    return bins, offsets


def _pack(frame: pd.DataFrame, items: np.ndarray, node: int, level: int, capacity: int, slack: int, carried: int):
    """Packs the items (numbers from 0 per row) and says which bins stay open."""
    inside = frame["length"].to_numpy(dtype=np.int64)
    lengths = np.bincount(items, weights=inside).astype(np.int64)
    bins, offsets = best_fit(lengths, capacity)
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    is_open = np.zeros(len(fill), dtype=bool)
    is_open[np.argsort(fill, kind="stable")[:carried]] = True
    is_open &= fill < capacity - slack
    own = bins[items]
    return frame.assign(
        sequence_id=(level << 56) + (node << 28) + own,
        offset=frame["offset"].to_numpy(dtype=np.int64) + offsets[items],
        open=is_open[own],
        node=node,
    )


def _pack_partition(frames: Iterator[pd.DataFrame], **how) -> Iterator[pd.DataFrame]:
    frame = pd.concat([f for f in frames if len(f)] or [pd.DataFrame()], ignore_index=True)
    if len(frame):
        yield _pack(frame.assign(offset=0), np.arange(len(frame)), TaskContext.get().partitionId(), 0, **how)


def _pack_node(key: tuple, frame: pd.DataFrame, level: int, **how) -> pd.DataFrame:
    frame = frame.sort_values(["sequence_id", "offset"], kind="stable", ignore_index=True)
    items = np.unique(frame["sequence_id"].to_numpy(), return_inverse=True)[1]
    return _pack(frame.drop(columns="parent"), items, int(key[0]), level, **how)


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, slack: int = 8, fan_in: int = 16, carried: int = 100_000
) -> DataFrame:
    """Places every piece in a sequence: adds sequence_id and offset.

    A sequence with at most `slack` tokens free is closed where it was made. Of
    the others, each node hands the `carried` emptiest to its parent, which
    joins `fan_in` nodes, and closes the rest, so no node holds more than
    `fan_in * carried` sequences. No row is lost either way. An empty input
    gives an empty result.
    """
    how = {"capacity": capacity, "slack": slack, "carried": carried}
    level = stored(pieces.mapInPandas(partial(_pack_partition, **how), LAYOUT), "packing")
    done, depth = None, 0
    while True:
        closed = level.filter(~F.col("open"))
        done = closed if done is None else done.unionByName(closed)
        rest = level.filter("open")
        last = rest.agg(F.max("node")).first()[0]
        if not last:  # one node is left, or nothing
            break
        depth += 1
        parents = rest.withColumn("parent", F.floor(F.col("node") / fan_in))
        merged = parents.groupBy("parent").applyInPandas(partial(_pack_node_at(depth), **how), LAYOUT)
        level = stored(merged, "packing")
    return done.unionByName(rest).drop("open", "node")


def _pack_node_at(depth: int):
    def pack(key, frame, **how):
        return _pack_node(key, frame, level=depth, **how)

    return pack


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096) -> DataFrame:
    """Packs all documents into as few sequences of at most `capacity` tokens as
    repeated best-fit finds.

    Returns one row per piece: doc_id, piece, start (tokens of the document
    before it), length, ids_crc32, sequence_id and offset. Null and empty texts
    are one token long, the end mark. Repeated rows are packed as often as they
    come; other columns are ignored.
    """
    pieces = stored(token_pieces(documents, tokenizer_definition(tokenizer_path), capacity), "packing")
    return pack_pieces(pieces, capacity)


def packed_sequences(documents: DataFrame, layout: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096) -> DataFrame:
    """The training sequences themselves: sequence_id and its token ids, from the
    documents and the layout that `pack_documents` gave them."""
    ids = token_pieces(documents, tokenizer_definition(tokenizer_path), capacity, keep_ids=True)
    placed = ids.select("doc_id", "piece", "ids").join(layout, ["doc_id", "piece"])
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(inside, F.lit(b""), lambda done, x: F.concat(done, x["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"), F.sum("length").alias("length"))


def document_packing(spark, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
