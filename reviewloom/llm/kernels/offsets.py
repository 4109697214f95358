"""Compute character spans of BPE tokens and attribute the tokens to text sections."""

import base64
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from reviewloom.kernels.arrays import concat_ranges, to_lists
from reviewloom.llm.kernels.text import slice_batches

# tiktoken's pre-tokenizer overflows its stack on about a million consecutive whitespace characters.
LONG_WHITESPACE = re.compile(r"(?<!\s)\s{100000}")

LINE = re.compile(r"[^\n]*+\n|[^\n]++")
SECTIONS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "name": pa.string()})
)


class Encoder:
    """A byte-level BPE tokenizer built from the contents of a rank file and a split pattern."""

    def __init__(self, rank_file: bytes, pattern: str):
        fields = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
        self._pattern, self._encoding = pattern, self._splitting_at(pattern)
        self._lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._lengths[list(self._ranks.values())] = list(map(len, self._ranks))

    def token_lengths(self, text: str) -> np.ndarray:
        """Tokenize the full text and return the byte length of each token."""
        if len(text) > 100_000 and LONG_WHITESPACE.search(text):
            encoding = self._splitting_at("(?s).+")
            pieces = regex.finditer(self._pattern, text)
            tokens = [
                token
                for piece in pieces
                for token in encoding.encode_ordinary(piece[0])
            ]
            return self._lengths[tokens]
        return self._lengths.take(
            self._encoding.encode_to_numpy(text, disallowed_special=())
        )

    def _splitting_at(self, pattern: str) -> tiktoken.Encoding:
        ranks = self._ranks
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def attribute_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, rule: str, by_lines: bool
) -> Iterator[pa.RecordBatch]:
    """Count the tokens in each ``text``, in total and per line or per entry in ``sections``.

    The texts in a slice are concatenated so that all spans are matched in one interval join.
    """
    for rows in slice_batches(batches):
        texts = rows["text"].to_pylist()
        lengths = [encoder.token_lengths(text) for text in texts]
        n_tokens = np.array([len(token_lengths) for token_lengths in lengths])
        token_spans = _character_spans("".join(texts).encode(), np.concatenate(lengths))

        sections = (
            pa.array(map(_line_spans, texts), SECTIONS_TYPE)
            if by_lines
            else rows["sections"]
        )
        flat, n_sections = (
            pc.list_flatten(sections),
            pc.list_value_length(sections).to_numpy(),
        )
        doc_indices = np.repeat(np.arange(len(texts)), n_sections)
        bounds = np.cumsum([0, *map(len, texts)])
        offsets, limits = bounds[doc_indices], np.diff(bounds)[doc_indices]
        starts, ends = _trim_overlaps(
            *(
                flat.field(name).to_numpy().clip(0, limits) + offsets
                for name in ("start", "end")
            )
        )
        counts, crossing = _allocate_tokens(*token_spans, starts, ends, rule)
        attributed = np.bincount(doc_indices, counts, len(texts)).astype(float)

        fields = [flat.field("name"), starts - offsets, ends - offsets, counts]
        section_stats = pa.StructArray.from_arrays(
            fields, ["name", "start", "end", "tokens"]
        )
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": n_tokens,
                "n_crossing": np.diff(
                    np.searchsorted(crossing, np.cumsum(n_tokens)), prepend=0
                ),
                "unattributed": np.abs(n_tokens - attributed).round(9),
                "sections": to_lists(section_stats, n_sections),
            }
        )


def _line_spans(text: str) -> list[tuple[int, int, str]]:
    return [
        (*line.span(), str(number))
        for number, line in enumerate(LINE.finditer(text), start=1)
    ]


def _trim_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trim sorted intervals so that none overlaps an earlier one."""
    ends = np.maximum.accumulate(np.maximum(starts, ends))
    return np.maximum(starts, np.concatenate([[0], ends])[:-1]), ends


def _character_spans(text: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert token byte lengths to character spans, including partially covered characters."""
    if lengths.sum() != len(text):
        raise ValueError("The split pattern must match every character of a text.")
    cumulative_chars = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    ends = np.cumsum(lengths)
    return cumulative_chars[ends - lengths] - 1, cumulative_chars[ends - 1]


def _allocate_tokens(
    starts, ends, section_starts, section_ends, rule: str
) -> tuple[np.ndarray, ...]:
    """Return token counts per section and the indices of tokens that cross a section boundary."""
    first = np.searchsorted(ends, section_starts, "right")
    n_overlaps = (np.searchsorted(starts, section_ends) - first) * (
        section_starts < section_ends
    )
    section = np.repeat(np.arange(len(first)), n_overlaps)
    token = concat_ranges(first, n_overlaps)
    begins_inside = starts[token] >= section_starts[section]
    crosses = ~begins_inside | (ends[token] > section_ends[section])
    n_contained = n_overlaps - np.bincount(section[crosses], minlength=len(first))

    section = section[crosses]
    token = token[crosses]
    begins_inside = begins_inside[crosses]
    start, end = starts[token], ends[token]
    overlap = np.minimum(end, section_ends[section]) - np.maximum(
        start, section_starts[section]
    )
    if rule == "first":
        weights = begins_inside
    elif rule == "proportional":
        weights = overlap / (end - start)
    else:
        order = np.lexsort((section, -overlap, token))
        weights = np.zeros(len(token))
        weights[order[np.unique(token[order], return_index=True)[1]]] = 1
    return n_contained + np.bincount(section, weights, len(first)).astype(
        float
    ), np.unique(token)
