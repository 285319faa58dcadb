"""Split a text into overlapping passages."""

from __future__ import annotations

import regex

from scanlake.llm.terms import NON_WORD_PATTERN

_WORD_SEPARATOR_PATTERN = regex.compile(NON_WORD_PATTERN)


def compute_passage_bounds(text: str, length: int) -> list[tuple[int, int]]:
    """Return (start, stop) offsets of passages of about ``length`` characters that cover the text.

    Consecutive passages overlap by half and are split at word boundaries. A text that fits in a
    single passage returns an empty list.
    """
    if len(text) <= length:
        return []
    n_strides = round(2 * len(text) / length)
    boundaries = [0]
    for stride_idx in range(1, n_strides + 1):
        if (offset := len(text) * stride_idx // n_strides) > boundaries[-1]:
            separator = _WORD_SEPARATOR_PATTERN.search(text, offset)
            boundaries.append(separator.start() if separator else len(text))
    return list(zip(boundaries, boundaries[2:])) if len(boundaries) > 3 else []
