"""Test decontamination against a brute-force item-document comparison. All text is synthetic."""

import random
import re

import pytest

from reviewloom.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
    with_clashing_columns,
)


def make_benchmark_df(spark, items: list[tuple]):
    return with_clashing_columns(table(spark, items, "item_id bigint, text string"))


def shingles(text: str | None) -> set[str]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {""}


@pytest.mark.usefixtures("any_limits")
def test_matches_brute_force_on_exact_truncated_split_and_reformatted_items(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, length)
        for length in (1, 4, 5, 6, 8, 13, 20, 21, 37, 70, 150, 400)
    ]
    rows = make_edge_case_documents()
    rows.append((950, rows[3][1] + " " + texts[3]))
    for text in texts:
        words = text.split()
        midpoint, noise = len(words) // 2, generate_text(rng, 300)
        variants = [
            text,
            f"{noise} {text.upper().replace(' ', ',\n')} {noise}",
            " ".join([*words[: midpoint + 4], noise, *words[midpoint:]]),
            *(
                " ".join([noise, *words[: int(fraction * len(words))]])
                for fraction in (0.5, 0.8, 0.9)
            ),
        ]
        rows += [(len(rows) + n, variant) for n, variant in enumerate(variants)]
    items = [
        *enumerate(texts),
        (50, None),
        (51, "?!"),
        (None, rows[4][1]),
        (52, rows[9][1]),
    ]

    shingled_docs = [(row[0], shingles(row[1])) for row in rows]
    expected = [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for item_id, text in items
        if (item_shingles := shingles(text))
        for doc_id, doc_shingles in shingled_docs
        if len(item_shingles & doc_shingles) / len(item_shingles) >= 0.8
    ]
    assert any(0.8 <= row[-1] < 1 for row in expected)
    matches_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items + items[:3])
    )
    assert_rows(matches_df, expected)


@pytest.mark.usefixtures("any_limits")
def test_drops_only_contaminated_documents(spark):
    rows = make_edge_case_documents()
    docs_df = make_documents_df(spark, rows)
    unmatched_items = [(n, "in none of these texts") for n in range(3, 30)]
    clean_df = drop_contaminated(
        docs_df,
        make_benchmark_df(spark, [(1, rows[4][1]), (2, rows[8][1]), *unmatched_items]),
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (n,) for n in (None, 900, 901, 902, 903, 905, 905)
    ]


def test_empty_tables_and_null_text_produce_no_matches(spark):
    items = [(1, "one two three four five")]
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, items)
    ).isEmpty()
    assert find_contamination(
        make_documents_df(spark, [(1, None)]), make_benchmark_df(spark, items)
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, items), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_finds_very_long_item_among_many_short_documents(spark):
    long_text = generate_text(random.Random(17), 300_000)
    docs_df = make_documents_df(
        spark, [(0, long_text), *((n, "a short text") for n in range(1, 5_000))]
    )
    matches_df = find_contamination(docs_df, make_benchmark_df(spark, [(7, long_text)]))
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "containment") == [
        (0, 7, 1.0)
    ]
