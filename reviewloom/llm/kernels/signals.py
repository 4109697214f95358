"""Language-agnostic quality signals for distinguishing prose from low-quality text."""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

from reviewloom.kernels.arrays import from_matrix
from reviewloom.llm.kernels.text import classify, code_points, runs, slice_batches

SPACE, CAPITAL, LETTER, DIGIT, PUNCTUATION, SYMBOL = KINDS = range(6)

# Punctuation typical of ordinary prose. All other punctuation marks count as symbols.
PROSE_MARKS = ".,;:?'\"()-–—‘’“”„«»…¿。、，"
SENTENCE_ENDS = (".", "?", "!", '"', "”", "。")

SHORT_WORD = 3
LONG_WORD = 20

# Count repeated words within windows of this size, or every long text would score as repetitive.
WINDOW_WORDS = 50

SIGNALS = (
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "words_with_symbols",
    "words_without_letters",
    "words_in_capitals",
    "short_words",
    "long_words",
    "repeated_words",
    "repeated_line_share",
    "unfinished_line_share",
    "brevity",
)


def signal_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with its quality ``signals``."""
    for rows in slice_batches(batches):
        signals = from_matrix(text_signals(rows["text"].to_pylist()))
        yield rows.drop_columns("text").append_column("signals", signals)


def text_signals(texts: list[str]) -> np.ndarray:
    """Return one row of ``SIGNALS`` per text, all in [0, 1]. Brevity is 1 if there are no words."""
    codepoints, bounds = code_points(texts)
    char_bits = classify(codepoints, _char_class_bits)
    starts, ends = runs(char_bits != 1 << SPACE)
    word_bounds = np.searchsorted(starts, bounds)
    n_words = np.diff(word_bounds)
    n_chars = np.maximum(np.diff(bounds) - 1, 1)

    def char_ratio(kind: int) -> np.ndarray:
        return (
            np.diff(np.searchsorted(np.flatnonzero(char_bits == 1 << kind), bounds))
            / n_chars
        )

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(mask), word_bounds))
        return counts / np.maximum(n_words, 1)

    word_bits = np.bitwise_or.reduceat(char_bits, starts)
    lengths = ends - starts
    letter_bits = word_bits & (1 << CAPITAL | 1 << LETTER)
    return np.column_stack(
        [
            *map(char_ratio, (CAPITAL, DIGIT, PUNCTUATION, SYMBOL)),
            word_ratio(word_bits & 1 << SYMBOL),
            word_ratio(letter_bits == 0),
            word_ratio((letter_bits == 1 << CAPITAL) & (lengths > 1)),
            word_ratio((letter_bits > 0) & (lengths <= SHORT_WORD)),
            word_ratio(lengths >= LONG_WORD),
            [_repetition_ratios(text) for text in texts],
            1 / np.sqrt(1 + n_words),
        ]
    )


def _char_class_bits(characters: np.ndarray) -> np.ndarray:
    predicates = (
        np.strings.isspace,
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdigit,
    )
    conditions = [
        *(fn(characters) for fn in predicates),
        np.isin(characters, list(PROSE_MARKS)),
    ]
    return (1 << np.select(conditions, KINDS[:SYMBOL], SYMBOL)).astype(np.uint8)


def _repetition_ratios(text: str) -> tuple[float, float, float]:
    """Return the ratios of repeated words, duplicate lines and lines without end punctuation.

    Both line ratios are weighted by character count.
    """
    words = text.split()
    lines = [line.strip() for line in text.split("\n")]
    if not words:
        return 0.0, 0.0, 0.0
    n_chars = sum(map(len, lines))
    unterminated_chars = sum(
        len(line) for line in lines if not line.endswith(SENTENCE_ENDS)
    )
    deduped_chars = sum(map(len, set(lines)))
    unique_words = sum(map(len, map(set, batched(words, WINDOW_WORDS))))
    return (
        1 - unique_words / len(words),
        1 - deduped_chars / n_chars,
        unterminated_chars / n_chars,
    )
