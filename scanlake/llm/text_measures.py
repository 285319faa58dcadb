"""Document-level text metrics used by the quality rules."""

from __future__ import annotations

import re
import string
from collections import Counter
from operator import eq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from scanlake.llm.arrays import make_binary_udf
from scanlake.llm.columns import (
    MARKUP_SYMBOLS,
    WHITESPACE,
    text_bytes,
    with_struct_fields,
)

REPEAT_WINDOW = 5

_UNCOUNTED_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))
# Character class of each byte: "#" for markup symbols, "!" for exclamation and question marks,
# "." for full stops, "," for other punctuation, "A" for uppercase letters and " " for whitespace.
_CHAR_CLASSES = {
    **dict.fromkeys(string.punctuation, ","),
    **dict.fromkeys(MARKUP_SYMBOLS, "#"),
    **dict.fromkeys("!?", "!"),
    **dict.fromkeys(string.ascii_uppercase, "A"),
    **dict.fromkeys(WHITESPACE, " "),
    ".": ".",
}
_CHAR_CLASS_TABLE = bytes.maketrans(
    "".join(_CHAR_CLASSES).encode(), "".join(_CHAR_CLASSES.values()).encode()
)
_NOISY_WORD_PATTERN = re.compile(rb"(?:#|AA|!!)[^ ]*")


class TextMetrics(NamedTuple):
    """The counts returned by :func:`compute_text_metrics`."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_marks: int
    n_capitals: int
    n_sentences: int
    n_noisy_words: int
    n_stutters: int
    n_top_word: int


def compute_text_metrics(text: bytes) -> TextMetrics:
    """Compute the following counts for a UTF-8 text:

    - words, characters in words, and markup symbols
    - non-blank lines, and those that duplicate an earlier line
    - words covered by a repeated word 5-gram, including its first occurrence
    - ASCII punctuation marks, uppercase letters, and words that end a sentence
    - noisy words, which contain a markup symbol, two consecutive uppercase letters, or two
      consecutive exclamation or question marks
    - words that repeat the previous word, and occurrences of the most frequent word
    """
    words = text.split()
    char_classes = text.translate(_CHAR_CLASS_TABLE) + b" "
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols = char_classes.count(b"#")
    return TextMetrics(
        n_words=len(words),
        word_chars=len(text.translate(None, _UNCOUNTED_BYTES)),
        n_symbols=n_symbols,
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_marks=n_symbols + sum(map(char_classes.count, b",.!")),
        n_capitals=char_classes.count(b"A"),
        n_sentences=char_classes.count(b". ") + char_classes.count(b"! "),
        n_noisy_words=len(_NOISY_WORD_PATTERN.findall(char_classes)),
        n_stutters=sum(map(eq, words, words[1:])),
        n_top_word=max(Counter(words).values(), default=0),
    )


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add a column for each :class:`TextMetrics` field. All are 0 for null or blank text."""

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct(dict.fromkeys(TextMetrics._fields, pa.int64()))
        return pa.array(
            [tuple(compute_text_metrics(text)) for text in texts.to_pylist()],
            struct_type,
        )

    metrics_udf = make_binary_udf(
        lambda: compute_batch_metrics,
        ", ".join(f"{name} bigint" for name in TextMetrics._fields),
    )
    return with_struct_fields(docs, metrics_udf(text_bytes()), TextMetrics._fields)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*[words[i:] for i in range(REPEAT_WINDOW)]))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return REPEAT_WINDOW + sum(
        min(b - a, REPEAT_WINDOW) for a, b in zip(starts, starts[1:])
    )
