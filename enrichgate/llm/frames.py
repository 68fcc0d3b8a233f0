"""Frames of a size that a task can hold several times over."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

TEXTS_AT_ONCE = 500


def few(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most 500 texts."""
    for frame in frames:
        for at in range(0, len(frame), TEXTS_AT_ONCE):
            yield frame.iloc[at : at + TEXTS_AT_ONCE]
