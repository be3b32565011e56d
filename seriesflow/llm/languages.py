"""Language identification of web pages by fusing several kinds of evidence.

What a page's text says is combined by Bayes' rule with the language its markup
declares, its address suffix and a prior for its host. How far each declared language
and suffix can be trusted, and how common each language is on a host, comes from all
pages by grouped aggregation. Hosts with few pages lean on their domain, and domains
on all pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.storage import stored

CELLS = 1 << 15
HIDDEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*>", re.S | re.I)


def visible_text(page: str | None) -> str:
    """The text of a page without markup, scripts and comments."""
    return html.unescape(HIDDEN.sub(" ", page or ""))


def trigrams(text: str) -> np.ndarray:
    """The hashed cells of all runs of three characters; signs and digits count as one
    and the same."""
    text = re.sub(r"[\W\d_]+", " ", text.lower())
    c = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    mixed = c[:-2] * np.uint64(0x9E3779B97F4A7C15) + c[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + c[2:] * np.uint64(0x165667B19E3779F9)
    return (mixed >> np.uint64(49)).astype(np.int64)


@dataclass
class TextModel:
    """Log probabilities of the cells for each language."""

    languages: list[str]
    weights: np.ndarray  # cells x languages

    def evidence(self, text: str, strength: float = 40.0) -> np.ndarray:
        """Log likelihood per language. Neighbouring runs of characters depend on each
        other, so a text counts as at most `strength` independent ones."""
        cells = trigrams(text)
        if not len(cells) or not text.strip():
            return np.zeros(len(self.languages))
        found = self.weights[cells].mean(axis=0) * min(strength, len(cells))
        return found - found.max()


def fit_text_model(documents: DataFrame, fit_rows: int = 6000) -> TextModel:
    """Counts character runs per language in at most `fit_rows` documents whose `lang`
    is known, chosen by a hash of their ids."""
    known = documents.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows).dropDuplicates(["doc_id"])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"]):
                totals[lang] = totals.get(lang, 0) + np.bincount(trigrams(text or ""), minlength=CELLS)
        if totals:
            yield pd.DataFrame({"lang": list(totals), "counts": [x.tolist() for x in totals.values()]})

    # at most fit_rows narrow rows are broadcast; one row per language and task comes back
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.mapInPandas(count, "lang string, counts array<long>").toPandas()
    if not len(rows):
        return TextModel(["und"], np.zeros((CELLS, 1)))
    sums = {lang: np.sum(list(x), axis=0) for lang, x in rows.groupby("lang")["counts"]}
    languages = sorted(sums)
    counts = np.array([sums[x] for x in languages], dtype=np.float64).T + 0.1
    return TextModel(languages, np.log(counts / counts.sum(axis=0)))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def identify_languages(pages: DataFrame, model: TextModel, weight: float = 5.0) -> DataFrame:
    """One row per page (page_id, url, html): page_id, lang, probability, text_lang (by
    the text alone) and declared.

    `weight` is how many pages the next wider group counts for in a host's prior, in a
    domain's, and in the trust in a declaration or suffix. A page doesn't count towards
    its own priors. Missing or broken addresses share one group, as do missing
    declarations; a null or empty text leaves the decision to the other evidence.
    """
    names = model.languages
    each = range(len(names))

    @F.pandas_udf("array<double>")
    def read(pages: pd.Series) -> pd.Series:
        return pd.Series([model.evidence(visible_text(p)).tolist() for p in pages])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    seen = pages.select("page_id", host.alias("host"), declared.alias("declared"), read("html").alias("text"))
    seen = seen.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)).withColumn(
        "suffix", F.regexp_extract("host", r"([^.]+)$", 1)
    )
    top = F.array_max("text")
    shares = F.transform("text", lambda x: F.exp(x - top))
    total = F.aggregate(shares, F.lit(0.0), lambda a, x: a + x)
    seen = stored(seen.withColumn("share", F.transform(shares, lambda x: x / total)), "languages")

    sums = lambda name: F.array(*[F.sum(F.col("share")[i]) for i in each]).alias(name)
    overall = seen.agg(sums("total")).first()["total"]  # one number per language
    joined = seen
    for key in ("host", "domain", "suffix", "declared"):
        joined = joined.join(seen.groupBy(key).agg(sums(f"of_{key}")), key)
    overall = np.array([x or 0.0 for x in overall])

    @F.pandas_udf("struct<lang: string, probability: double, text_lang: string>")
    def fuse(
        text: pd.Series, share: pd.Series, host: pd.Series, domain: pd.Series, suffix: pd.Series, declared: pd.Series
    ) -> pd.DataFrame:
        if not len(text):
            return pd.DataFrame({"lang": [], "probability": [], "text_lang": []})
        text, share, host, domain, suffix, declared = (
            np.stack(x.to_numpy()) for x in (text, share, host, domain, suffix, declared)
        )
        others = lambda counts: np.maximum(0, counts - share)
        smooth = lambda counts, wider: (counts + weight * wider) / (counts.sum(axis=1, keepdims=True) + weight)
        common = (others(overall) + 1) / (others(overall) + 1).sum(axis=1, keepdims=True)
        prior = smooth(others(host), smooth(others(domain), common))
        # how much more often a sign comes with a language than languages do in general
        lift = lambda counts: np.log(smooth(others(counts), common) / common)
        final = _softmax(text + np.log(prior) + lift(suffix) + lift(declared))
        name = lambda x: np.array(names, dtype=object)[x.argmax(axis=1)]
        return pd.DataFrame({"lang": name(final), "probability": final.max(axis=1), "text_lang": name(text)})

    columns = ["text", "share", "of_host", "of_domain", "of_suffix", "of_declared"]
    return joined.select("page_id", "declared", fuse(*columns).alias("found")).select("page_id", "found.*", "declared")


def page_languages(spark, data_dir: str) -> DataFrame:
    """The language of every page."""
    model = fit_text_model(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return identify_languages(spark.read.parquet(f"{data_dir}/pages.parquet"), model)
