"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A generator that got stuck, a menu pasted four times or a table of equal rows is a run: at
least four rounds of the same words. The words of a stretch are read into a suffix automaton.
Each node of its link tree remembers where its strings last ended. The next word then walks
from its prefix to the root and recolours that path with its own place, as the access
operation of link-cut trees does. Where a coloured segment of length L last ended d words ago
and L >= 3 d, the L + d words up to here have period d.

The colours of one heavy path of the tree lie on a stack, shallowest on top, since every walk
recolours the upper end of the paths it meets. A walk costs as many steps as segments change.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4  # periods that make a run
SHORTEST = 6  # words of a run
RUNS = "array<struct<start: long, length: long, period: long>>"


def numbered(words: list[bytes]) -> list[int]:
    """A number for each word, equal for equal words: where the word comes last."""
    places = {word: i for i, word in enumerate(words)}
    return [places[word] for word in words]


def link_tree(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of `codes`: each state's link and greatest length, and the state
    of each prefix. State 0 is the root."""
    link, length, after = [-1], [0], [{}]
    prefixes, last = [], 0
    for size, code in enumerate(codes, 1):
        state = len(link)
        link.append(0)
        length.append(size)
        after.append({})
        p = last
        while p >= 0 and code not in after[p]:
            after[p][code] = state
            p = link[p]
        if p >= 0:
            q = after[p][code]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(link)
                link.append(link[q])
                length.append(length[p] + 1)
                after.append(after[q].copy())
                while p >= 0 and after[p].get(code) == q:
                    after[p][code] = copy
                    p = link[p]
                link[q] = link[state] = copy
        prefixes.append(state)
        last = state
    return link, length, prefixes


def heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The uppermost state of each state's heavy path, which goes on to the largest child."""
    order = np.argsort(length, kind="stable").tolist()
    size = [1] * len(link)
    heavy = [0] * len(link)
    for v in reversed(order[1:]):  # all children of a state are longer than the state
        p = link[v]
        size[p] += size[v]
        if not heavy[p] or size[v] > size[heavy[p]]:
            heavy[p] = v
    top = [0] * len(link)
    for v in order[1:]:
        top[v] = top[link[v]] if heavy[link[v]] == v else v
    return top


def runs_in(codes: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run in `codes`, by start and period."""
    link, length, prefixes = link_tree(codes)
    top = heavy_paths(link, length)
    colours: dict[int, list[tuple[int, int]]] = {}
    ends: dict[tuple[int, int], int] = {}
    for here, v in enumerate(prefixes):
        seen = -1  # colours grow towards the root; only a segment's deepest state counts
        while v > 0:
            size = length[v]
            stack = colours.setdefault(top[v], [])
            met = []
            while stack and stack[-1][0] <= size:
                met.append(stack.pop())
            if stack and (not met or met[-1][0] < size):
                met.append((size, stack[-1][1]))
            stack.append((size, here))
            for depth, end in reversed(met):
                period = here - end
                if end != seen and depth >= (ROUNDS - 1) * period:
                    ends[here - depth - period + 1, period] = here
                seen = end
            v = link[top[v]]
    found = ((start, end - start + 1, period) for (start, period), end in ends.items())
    return sorted((run for run in found if run[1] >= SHORTEST), key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by one space, only the first round left of each run."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        runs, counts, texts = [], [], []
        for text in batch.pop("text"):
            words = (text or "").encode("utf-8", "surrogatepass").split()  # at the white space of ASCII
            found = runs_in(numbered(words))
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            counts.append(len(words))
            texts.append(without_repeats(words, found))
        yield batch.assign(n_words=counts, runs=runs, collapsed=texts)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed for every row of `documents`.

    Words are what ASCII white space separates. A run is a stretch of consecutive words with a
    smallest period, at least four rounds and six words long, that no neighbouring word
    prolongs. `runs` lists them by start and period; `collapsed` is the text with one space
    between words and without those after a run's first round.

    A null or empty text has no words, no runs and an empty `collapsed`. Repeated rows are
    treated alike, each by itself; other columns are ignored."""
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string"
    return documents.select("doc_id", "text").mapInPandas(_find, schema)


def longest_run(runs: str) -> Column:
    """The longest run of the named column as (less, start, period), where `less` is minus its
    length: the first of equally long ones, then that of the shorter period. Null without runs."""
    return F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
