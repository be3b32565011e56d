"""Document quality by attention over passages.

A label belongs to a whole document, yet a document is often bad in one part only.
So every passage is encoded by itself, a gated attention learns from the document
labels which passages decide, and the weighted passage representation is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 512  # bytes
SHAPES = 256  # hashed pairs of neighbouring bytes
WIDTH = SHAPES + 2
BLOCK = 1024  # passages that are encoded at once


def passages(text: str | None) -> Iterator[np.ndarray]:
    """Features of every passage of a text, in blocks: the square root of the share
    of each hashed byte pair, the variety of the pairs and the passage's length. An
    empty text is one passage of zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    for start in range(0, max(1, len(data)), PASSAGE * BLOCK):
        part = data[start : start + PASSAGE * BLOCK].astype(np.int64)
        n = max(1, -(-len(part) // PASSAGE))
        pairs = (part[:-1] * 31 + part[1:] * 7) % SHAPES
        where = np.arange(len(pairs)) // PASSAGE * SHAPES
        counts = np.bincount(where + pairs, minlength=n * SHAPES)[: n * SHAPES].reshape(n, SHAPES)
        total = np.maximum(1, counts.sum(axis=1, keepdims=True))
        variety = np.log(np.maximum(1, np.count_nonzero(counts, axis=1, keepdims=True)) / total)
        yield np.hstack([np.sqrt(counts / total), variety, np.log(total) / 4]).astype(np.float32)


@dataclass
class AttentionModel:
    """Encoder, gated attention and output weights."""

    weights: dict[str, np.ndarray]

    def encode(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.weights["encoder"] + self.weights["shift"])

    def score(self, encoded: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One score per document, whose passages begin at `starts`."""
        return self._forward(encoded, starts)["score"]

    def _forward(self, encoded: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        sizes = np.diff(np.append(starts, len(encoded)))
        view, gate = np.tanh(encoded @ w["view"]), 1 / (1 + np.exp(-encoded @ w["gate"]))
        attention = (view * gate) @ w["attention"]
        attention = np.exp(attention - np.repeat(np.maximum.reduceat(attention, starts), sizes))
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        pooled = np.add.reduceat(encoded * attention[:, None], starts, axis=0)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["bias"], -30, 30)))
        return {"sizes": sizes, "view": view, "gate": gate, "a": attention, "pooled": pooled, "score": score}

    def gradients(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, encoded = self.weights, self.encode(features)
        f = self._forward(encoded, starts)
        error = (f["score"] - labels) / len(labels)
        d_pooled = np.repeat(error, f["sizes"])[:, None] * w["out"]
        d_a = (d_pooled * encoded).sum(axis=1)
        mean = np.add.reduceat(d_a * f["a"], starts)
        d_logit = f["a"] * (d_a - np.repeat(mean, f["sizes"]))
        d_mix = d_logit[:, None] * w["attention"]
        d_view = d_mix * f["gate"] * (1 - f["view"] ** 2)
        d_gate = d_mix * f["view"] * f["gate"] * (1 - f["gate"])
        d_encoded = d_pooled * f["a"][:, None] + d_view @ w["view"].T + d_gate @ w["gate"].T
        d_encoded *= 1 - encoded**2
        return {
            "encoder": features.T @ d_encoded,
            "shift": d_encoded.sum(axis=0),
            "view": encoded.T @ d_view,
            "gate": encoded.T @ d_gate,
            "attention": (f["view"] * f["gate"]).T @ d_logit,
            "out": f["pooled"].T @ error,
            "bias": error.sum(keepdims=True),
        }


def fit_attention(
    features: list[np.ndarray], labels: np.ndarray, width: int = 16, epochs: int = 20, batch: int = 32, seed: int = 7
) -> AttentionModel:
    """Fits the model to documents given as passage features. Without both labels
    among them every score is the smoothed share of label 1."""
    rng = np.random.default_rng(seed)
    weights = {
        "encoder": rng.normal(0, 0.3, (WIDTH, width)),
        "shift": np.zeros(width),
        "view": rng.normal(0, 0.3, (width, width)),
        "gate": rng.normal(0, 0.3, (width, width)),
        "attention": rng.normal(0, 0.3, width),
        "out": np.zeros(width),
        "bias": np.array([np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))]),
    }
    model = AttentionModel({k: v.astype(np.float32) for k, v in weights.items()})
    if len(set(labels.tolist())) < 2:
        return model
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(features))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            sizes = [len(features[i]) for i in chosen]
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            found = model.gradients(np.concatenate([features[i] for i in chosen]), starts, labels[chosen])
            step += 1
            rate = 0.01 * (1 - epoch / epochs)
            for k, g in found.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                model.weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a third of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = 6000) -> AttentionModel:
    """Fits the model to at most `fit_rows` labelled documents, chosen by a hash of
    their ids among those that are not held out. Labels that are null are left out."""
    known = labels.filter("quality IN (0, 1)").filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            blobs = [np.concatenate(list(passages(t))).astype(np.float16).tobytes() for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "label": frame["label"], "features": blobs})

    # at most fit_rows narrow rows are broadcast
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.mapInPandas(describe, "doc_id long, label int, features binary").toPandas().sort_values("doc_id")
    features = [np.frombuffer(b, dtype=np.float16).reshape(-1, WIDTH).astype(np.float32) for b in rows["features"]]
    return fit_attention(features, rows["label"].to_numpy(dtype=np.float32))


def score_quality(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """`documents` with a score from 0 to 1 of the whole text; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            out = []
            for at in range(0, len(series), 256):
                encoded = [np.concatenate([model.encode(x) for x in passages(t)]) for t in series.iloc[at : at + 256]]
                starts = np.concatenate([[0], np.cumsum([len(e) for e in encoded])[:-1]])
                out.append(model.score(np.concatenate(encoded), starts))
            yield pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return documents.withColumn("score", score("text"))


def document_quality(spark, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
