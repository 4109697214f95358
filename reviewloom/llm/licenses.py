"""Detect license notices with an exact set-containment join, using only DataFrame functions.

Texts are split into blocks, and a block matches a template if it contains a given fraction of the
template's distinct words. Words are ordered by block frequency across the corpus, rarest first.
Three lossless filters then prune the candidate pairs before verification (Xiao, Wang, Lin and
Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008):

- length: a block needs at least as many vocabulary words as the template's required overlap;
- prefix: it must contain one of the template's rarest words, as no match can omit them all;
- position: from their first common word on, enough words must remain on both sides.
"""

import json
import math
import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.llm.license_texts import PHRASES, TEMPLATES, Template
from reviewloom.llm.rows import text_or_empty
from reviewloom.sources.scratch import materialize

MIN_CONTAINMENT = 0.8

# After ASCII lower-casing, a word is a run of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Split at blank lines or lines that end a sentence, so line-wrapped notices stay in one block.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)"

# Capped because template words are broadcast and their ordering is embedded in the query plan.
MAX_TEMPLATE_WORDS = 200_000

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_license_blocks(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return every matching pair of text block and template.

    Rows have ``doc_id``, the zero-based ``block`` and ``template`` indices, the template's
    ``label`` and the ``containment``. Nulls and duplicates are handled as in ``scan_licenses``.
    """
    scanned = _scan(docs, templates, {})
    matches = _match_templates(scanned, templates, min_containment)
    return matches.select("doc_id", "block", "template", "label", "containment")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the licenses detected in each row of ``docs``.

    ``n_words`` is the word count. ``n_base`` counts exact matches of ``phrases``; ``first_word``
    and ``last_word`` are the zero-based word offsets of the first and last match, or null; and
    ``base_labels`` lists their labels. ``labels`` also includes those of matching templates. Only
    the highest containment per block and family counts, with ties broken by template order. Labels
    are deduplicated, sorted and comma-separated. ``score`` is the highest containment, 1 for a
    phrase match and 0 if nothing matches.

    Null text is treated as empty, so it has no words or labels. Null ids and duplicate rows are
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    scanned = _scan(docs, templates, phrases)
    ranking_key = F.struct(
        "containment", (-F.col("template")).alias("priority"), "label"
    )
    template_matches = (
        _match_templates(scanned, templates, min_containment)
        .groupBy("row", "block", "family")
        .agg(F.max(ranking_key).alias("best"))
        .groupBy("row")
        .agg(
            F.collect_set("best.label").alias("found"),
            F.max("best.containment").alias("score"),
        )
    )
    base_labels = F.col("places.label")
    starts = F.col("places.start")
    return scanned.join(template_matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _format_labels(base_labels).alias("base_labels"),
        _format_labels(F.concat(base_labels, F.coalesce("found", F.array()))).alias(
            "labels"
        ),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.zeroifnull("score"))
        .alias("score"),
    )


def words_of(text: str) -> list[str]:
    """Tokenise a template or phrase using the same rules as for documents."""
    return re.findall(WORD_PATTERN, text.translate(_LOWER_CASE))


def _scan(
    docs: DataFrame, templates: Sequence[Template], phrases: Mapping[str, str]
) -> DataFrame:
    """Scan the texts once, materializing phrase matches and each block's vocabulary words."""
    template_words = [set(words_of(template.text)) for template in templates]
    if not (templates and all(template_words) and all(map(words_of, phrases))):
        raise ValueError(
            "Need at least one template, and a word in every template and phrase."
        )
    if sum(map(len, template_words)) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_WORDS} template words at a time."
        )
    vocabulary = sorted(set().union(*template_words))

    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    blocks = F.transform(
        F.split(lowercase_text, BLOCK_END_PATTERN),
        lambda block: F.regexp_extract_all(block, F.lit(WORD_PATTERN), 0),
    )
    filtered_blocks = F.transform(
        "blocks",
        lambda words: F.array_distinct(F.filter(words, lambda w: w.isin(vocabulary))),
    )
    empty_matches = F.array().cast("array<struct<start: bigint, label: string>>")
    phrase_matches = (
        _find_phrase_matches(F.col("words"), words_of(text), label)
        for text, label in phrases.items()
    )
    scanned = (
        docs.select("doc_id", blocks.alias("blocks"))
        .withColumn("words", F.flatten("blocks"))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            F.concat(empty_matches, *phrase_matches).alias("places"),
            filtered_blocks.alias("blocks"),
        )
    )
    return materialize(scanned, "license-words")


def _find_phrase_matches(words: Column, phrase: list[str], label: str) -> Column:
    """Return the ``start`` offset and ``label`` of each occurrence of ``phrase`` in ``words``."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda i: (words[i] == phrase[0])
        & (F.slice(words, i + 1, len(phrase)) == F.lit(phrase)),
    )
    starts = F.when(F.array_contains(words, max(phrase, key=len)), starts).otherwise(
        F.array()
    )
    return F.transform(
        starts,
        lambda i: F.struct(
            i.cast("bigint").alias("start"), F.lit(label).alias("label")
        ),
    )


def _match_templates(
    scanned: DataFrame, templates: Sequence[Template], min_containment: float
) -> DataFrame:
    """Join each scanned block to its matching templates and compute the ``containment``."""
    if not 0 < min_containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1.")
    blocks = scanned.select(
        "row", "doc_id", F.posexplode("blocks").alias("block", "words")
    )
    vocabulary = _order_words_by_frequency(blocks, templates)
    entries = _encode_templates(templates, vocabulary, min_containment)
    prefix_words = {
        vocabulary[token - 1] for entry in entries for token in entry["prefix"]
    }

    vocabulary_col = F.from_json(F.lit(json.dumps(vocabulary)), "array<string>")
    tokens = F.sort_array(
        F.transform("words", lambda word: F.array_position(vocabulary_col, word))
    )
    probes = (
        blocks.filter(F.size("words") >= min(entry["required"] for entry in entries))
        .filter(F.exists("words", lambda word: word.isin(sorted(prefix_words))))
        .select("row", "doc_id", "block", tokens.alias("held"))
        .select("*", F.posexplode("held").alias("position", "token"))
    )
    length_filter = F.size("held") >= F.col("required")
    position_filter = F.size("held") - F.col("position") >= F.col("required")
    is_first_common_token = ~F.arrays_overlap("rarer", "held")
    overlap = F.size(F.array_intersect("wanted", "held"))
    return (
        probes.join(F.broadcast(_prefix_index(scanned.sparkSession, entries)), "token")
        .filter(
            length_filter
            & position_filter
            & is_first_common_token
            & (overlap >= F.col("required"))
        )
        .withColumn("containment", overlap / F.size("wanted"))
    )


def _order_words_by_frequency(
    blocks: DataFrame, templates: Sequence[Template]
) -> list[str]:
    """Sort template words by ascending block frequency. Blocks contain only template words."""
    counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    words = {word for template in templates for word in words_of(template.text)}
    return sorted(words, key=lambda word: (counts.get(word, 0), word))


def _encode_templates(
    templates: Sequence[Template], vocabulary: list[str], min_containment: float
) -> list[dict]:
    """Encode each template as its tokens (``wanted``), ``required`` overlap and token ``prefix``.

    A token is a word's one-based index in ``vocabulary``.
    """
    token_ids = {word: index for index, word in enumerate(vocabulary, start=1)}
    entries = []
    for index, (label, family, text) in enumerate(templates):
        tokens = sorted({token_ids[word] for word in words_of(text)})
        min_overlap = math.ceil(round(min_containment * len(tokens), 9))
        token_sets = {
            "wanted": tokens,
            "prefix": tokens[: len(tokens) - min_overlap + 1],
        }
        entries.append(
            dict(
                token_sets,
                template=index,
                label=label,
                family=family,
                required=min_overlap,
            )
        )
    return entries


def _prefix_index(spark: SparkSession, entries: list[dict]) -> DataFrame:
    """Build an inverted index: one row per template prefix ``token``, with its ``rarer`` tokens."""
    entry_schema = (
        "template: int, label: string, family: string, required: int, "
        "wanted: array<bigint>, prefix: array<bigint>"
    )
    entries_col = F.from_json(
        F.lit(json.dumps(entries)), f"array<struct<{entry_schema}>>"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(entries_col))
        .select("*", F.posexplode("prefix").alias("depth", "token"))
        .withColumn("rarer", F.slice("wanted", 1, F.col("depth")))
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
