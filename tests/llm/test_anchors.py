"""Anchors stand for windows whatever else is read with them."""

from __future__ import annotations

import numpy as np

from formcast.llm.anchors import segments


def test_anchor_does_not_depend_on_the_batch():
    # Units are their own hashes here; the first two differ only in a low bit.
    window = np.array([(5 << 40) + (1 << 18), 5 << 40, 9 << 40], np.uint64)
    alone = segments(window, np.array([0, 3]), 3, 1)
    rest = np.full(1_000_000, 11 << 40, np.uint64)
    among_others = segments(np.r_[window, rest], np.array([0, 3, len(rest) + 3]), 3, 1)
    assert alone.anchor.tolist() == among_others.anchor[:1].tolist()
