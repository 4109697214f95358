"""Count document tokens and attribute them to fields or sections.

Tokens can cross section boundaries, so tokenizing sections separately would not match what a model
sees. Instead, each full document is encoded once and its token character spans are joined to its
section spans. Both are sorted and in the same row, so the join needs no shuffle.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.llm.kernels.offsets import Encoder, attribute_batches
from reviewloom.llm.rows import text_or_empty

RULES = ("first", "majority", "proportional")

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that common byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. It is broadcast, so executors need no copy of the file."""

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a ``.tiktoken`` file, defaulting to ``DEFAULT_RANK_FILE`` in ``TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        if file.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{file} is too large for a vocabulary.")
        return cls(file.read_bytes(), pattern)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens`` and ``sections`` with their ``tokens`` counts.

    Each entry in ``sections`` has a ``name``, ``start`` and exclusive ``end``, using zero-based
    code point offsets. By default, each line (including its line break) is a section named by its
    one-based line number. The ``n_crossing`` tokens that only partly overlap a section are
    attributed according to ``rule``:

    - ``first``: to the section, if any, containing the token's first character;
    - ``majority``: to the section containing most of its characters, the earlier one on a tie;
    - ``proportional``: to each section in proportion to its share of the token's characters.

    The remainder is reported as ``unattributed``, so the counts always sum to ``n_tokens``.

    Null text is treated as empty, with no tokens or lines. Sections are sorted and clipped to the
    text, and overlaps are assigned to the earlier section. Sections with a null bound are dropped.
    Null ids and duplicate rows are preserved. Other columns are ignored, and empty input returns an
    empty result.
    """
    if rule not in RULES:
        raise ValueError(f"The rule must be one of {', '.join(RULES)}.")
    section_cols = (
        [] if sections is None else [_sorted_sections(sections).alias("sections")]
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty(), *section_cols)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.rank_file, vocabulary.pattern)
    )
    by_lines = sections is None

    def attribute_tokens(batches):
        return attribute_batches(
            batches, Encoder(*broadcast_vocab.value), rule, by_lines
        )

    return texts.mapInArrow(
        attribute_tokens,
        "doc_id bigint, n_tokens bigint, n_crossing bigint, unattributed double, "
        "sections array<struct<name: string, start: bigint, end: bigint, tokens: double>>",
    )


def count_field_tokens(
    records: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Concatenate each record's ``fields`` and run ``count_tokens`` with one section per field.

    Null fields are treated as empty. Separators are not part of any section.
    """
    values = [text_or_empty(name) for name in fields]
    start, sections = F.lit(0), []
    for name, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    docs = records.select(
        "doc_id",
        F.concat_ws(separator, *values).alias("text"),
        F.array(*sections).alias("fields"),
    )
    return count_tokens(docs, vocabulary, F.col("fields"), rule)


def _sorted_sections(sections: Column) -> Column:
    def to_sortable_struct(section: Column) -> Column:
        bounds = (section[name].cast("bigint").alias(name) for name in ("start", "end"))
        return F.struct(*bounds, section["name"].cast("string").alias("name"))

    valid_sections = F.filter(
        sections, lambda x: x["start"].isNotNull() & x["end"].isNotNull()
    )
    return F.coalesce(
        F.sort_array(F.transform(valid_sections, to_sortable_struct)), F.array()
    )
