"""The word hashes that each task of the near-copy search holds."""

import numpy as np

from seriesflow.llm.near_copies import WordCodes, shingles


def test_held_words_are_bounded_and_change_no_result():
    codes = WordCodes()
    text = " ".join(f"w{i}" for i in range(200_000))  # made up, every word distinct
    first = shingles(text, codes)
    assert len(first) == 199_996 and len(codes) <= 1 << 17
    assert np.array_equal(first, shingles(text, codes))
