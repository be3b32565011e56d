"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into the phrases that a compressor would put in its dictionary.
Texts that share much of their dictionary would compress well together, so the
overlap of two phrase sets says how alike two texts are. A fingerprint keeps the
smallest hashes of the set, which is enough to estimate the overlap.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

KEPT = 128  # hashes in a fingerprint
LONGEST = 32  # characters of a word that is one symbol
MASK = (1 << 61) - 1


def symbols(text: str) -> list[str]:
    """What phrases are made of: words, and the single characters of anything longer
    than LONGEST, such as writing without spaces."""
    words = text.split(" ")
    if max(map(len, words)) <= LONGEST:
        return words
    return [x for word in words for x in ([word] if len(word) <= LONGEST else word)]


class Codes(dict):
    """A fixed number for each symbol, remembered once worked out."""

    def __missing__(self, symbol: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[symbol] = code = zlib.crc32(symbol.encode("utf-8", "surrogatepass")) + 1
        return code


def phrases(text: str, codes: Codes) -> set[int]:
    """Hashes of the dictionary phrases of a text: read from the start, each phrase is
    the shortest run of symbols not met before. A run is known by its hash."""
    known: set[int] = set()
    run = 0
    for code in map(codes.__getitem__, symbols(text)):
        run = (run * 0x5851F42D4C957F2D + code) & MASK
        if run not in known:
            known.add(run)
            run = 0
    return known


def fingerprint_of(text: str | None, codes: Codes) -> str:
    """The KEPT smallest 32-bit hashes of a text's phrases in hexadecimal, fewer if it
    has fewer phrases. An empty text has an empty fingerprint."""
    if not text:
        return ""
    found = phrases(text, codes)
    mixed = np.fromiter(found, dtype=np.uint64, count=len(found)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed >> np.uint64(32))[:KEPT].astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Estimated overlap of two phrase sets, from 0 to 1; exact for short texts. Two
    empty texts are alike."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s), dtype=">u4") for s in (a, b))
    # up to the end of every cut list it is known which set holds a hash
    limit = min([s[-1] for s in (x, y) if len(s) == KEPT], default=0xFFFFFFFF)
    x, y = x[x <= limit], y[y <= limit]
    same = len(np.intersect1d(x, y, assume_unique=True))
    return same / (len(x) + len(y) - same)


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of each whole text; null counts as empty."""
    codes = Codes()
    return pd.Series([fingerprint_of(t, codes) for t in texts], dtype=object)


@F.pandas_udf(DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How alike the texts behind two columns of fingerprints are."""
    return pd.Series([likeness(x or "", y or "") for x, y in zip(a, b)], dtype="float64")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row of `documents`."""
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))
