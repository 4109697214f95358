"""Test token-to-section attribution against a brute-force reference, on synthetic text."""

import base64
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from reviewloom.llm.tokens import RULES, Vocabulary, count_field_tokens, count_tokens
from tests.comparing import assert_rows
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)

SECTIONED_DOCUMENT_SCHEMA = "doc_id bigint, text string, parts array<struct<name: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


@pytest.fixture(scope="module")
def encoding(vocabulary) -> tiktoken.Encoding:
    fields = map(bytes.split, vocabulary.rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
    return tiktoken.Encoding(
        "", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def token_char_indices(encoding: tiktoken.Encoding, text: str) -> list[set[int]]:
    char_index_per_byte = iter(
        [i for i, character in enumerate(text) for _ in character.encode()]
    )
    token_bytes = encoding.decode_tokens_bytes(encoding.encode_ordinary(text))
    return [{next(char_index_per_byte) for _ in token} for token in token_bytes]


@pytest.mark.parametrize("rule", RULES)
def test_tokens_crossing_section_boundaries_follow_attribution_rule(
    spark, vocabulary, encoding, rule
):
    rng, rows = random.Random(8), []
    for doc_id in range(40):
        text = f"{generate_text(rng, 9)} 日本語 😀 <|endoftext|>\n\n information {generate_text(rng, 9)}"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=25))
        sections = [
            (f"s{a}", a, b)
            for a, b in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, sections))
    token_counts = count_tokens(
        table(spark, rows, SECTIONED_DOCUMENT_SCHEMA), vocabulary, F.col("parts"), rule
    )

    for row in token_counts.collect():
        _, text, sections = rows[row.doc_id]
        tokens = token_char_indices(encoding, text)
        expected = [0.0] * len(sections)
        n_crossing = 0
        for token in tokens:
            overlaps = [
                len(token & set(range(start, end))) for _, start, end in sections
            ]
            n_crossing += any(0 < overlap < len(token) for overlap in overlaps)
            for i, (_, start, end) in enumerate(sections):
                expected[i] += {
                    "first": start <= min(token) < end,
                    "majority": 0 < max(overlaps)
                    and overlaps.index(max(overlaps)) == i,
                    "proportional": overlaps[i] / len(token),
                }[rule]
        assert [section.tokens for section in row.sections] == pytest.approx(expected)
        assert (row.n_tokens, row.n_crossing) == (len(tokens), n_crossing)
        assert row.unattributed == pytest.approx(len(tokens) - sum(expected), abs=1e-6)


def test_all_tokens_are_attributed_to_lines_for_edge_case_rows(
    spark, vocabulary, encoding
):
    rows = [
        *make_edge_case_documents(),
        (1, "one\n\n two\n"),
        (2, "a" + " " * 150_000 + "b"),
    ]
    token_counts = count_tokens(make_documents_df(spark, rows), vocabulary)
    expected = [
        (
            doc_id,
            len(encoding.encode_ordinary(text or "")),
            0,
            len((text or "").splitlines()),
        )
        for doc_id, text, *_ in rows
    ]
    assert_rows(
        token_counts.select("doc_id", "n_tokens", "unattributed", F.size("sections")),
        expected,
    )
    assert count_tokens(make_documents_df(spark, []), vocabulary).isEmpty()


def test_null_and_empty_texts_have_zero_tokens(spark, vocabulary):
    token_counts = count_tokens(
        make_documents_df(spark, [(1, None), (2, "")]), vocabulary
    )
    assert_rows(token_counts, [(1, 0, 0, 0.0, []), (2, 0, 0, 0.0, [])])


def test_counts_tokens_in_very_long_whitespace_run(spark, vocabulary):
    docs = make_documents_df(spark, [(1, " " * 1_200_000 + "x")])
    assert count_tokens(docs, vocabulary).first().n_tokens == 1_200_000


def test_malformed_sections_are_sorted_and_clipped(spark, vocabulary):
    sections = [
        ("late", 5, 99),
        ("early", -4, 7),
        ("open", 2, None),
        None,
        (None, 9, 8),
    ]
    rows = [(1, "one two three", sections), (2, "one", None), (3, None, sections[:1])]
    token_counts = count_tokens(
        table(spark, rows, SECTIONED_DOCUMENT_SCHEMA), vocabulary, F.col("parts")
    )
    assert sorted(
        token_counts.select("doc_id", "unattributed", "sections").collect()
    ) == [
        (1, 0, [("early", 0, 7, 2), ("late", 7, 13, 1), (None, 13, 13, 0)]),
        (2, 1, []),
        (3, 0, [("late", 0, 0, 0)]),
    ]


def test_fields_are_concatenated_before_tokenization(spark, vocabulary):
    schema = "doc_id int, a string, b string, c string"
    records = table(spark, [(1, "inform", None, "ation")], schema)
    token_counts = count_field_tokens(
        records, vocabulary, ["a", "b", "c"], separator=""
    ).first()
    assert token_counts.n_tokens == 1
    assert token_counts.sections == [("a", 0, 6, 1), ("b", 6, 6, 0), ("c", 6, 11, 0)]
