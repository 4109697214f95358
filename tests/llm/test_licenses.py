"""Test license scanning against a brute-force block-template comparison. All text is synthetic."""

import random
import re

import pytest

from reviewloom.llm.license_texts import PHRASES, TEMPLATES, Template
from reviewloom.llm.licenses import find_license_blocks, scan_licenses
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import make_documents_df, make_edge_case_documents


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_preserve_all_matching_blocks(spark, threshold):
    rng = random.Random(1)

    def generate_block(length: int) -> str:
        return " ".join(f"w{int(rng.paretovariate(0.5)) % 30}" for _ in range(length))

    templates = [
        Template(f"t{n}", "any", generate_block(rng.randint(1, 20))) for n in range(25)
    ]
    doc_blocks = [
        [generate_block(rng.randint(1, 40)) for _ in range(3)] for _ in range(120)
    ]
    expected = [
        (doc_id, block_index, template_index, template.label, containment)
        for doc_id, blocks in enumerate(doc_blocks)
        for block_index, text in enumerate(blocks)
        for template_index, template in enumerate(templates)
        for template_tokens in [set(tokenize(template.text))]
        if (
            containment := len(template_tokens & set(tokenize(text)))
            / len(template_tokens)
        )
        >= threshold
    ]
    docs_df = make_documents_df(spark, list(enumerate(map("\n\n".join, doc_blocks))))
    assert_rows(find_license_blocks(docs_df, templates, threshold), expected)


def test_labels_notices_with_matching_license(spark):
    edited_mit_text = (
        TEMPLATES[1].text.replace("obtaining ", "who gets\n").replace("and ", "and\r\n")
    )
    expected_labels = {
        "Intro.\nReleased under the MIT License.": "mit",
        "Released under the Apache License, Version 2.0.": "apache-2",
        "Under the MIT license or the Apache License version 2": "apache-2,mit",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc,cc-by-nc-sa",
        "Licensed under CC BY 4.0.": "cc-by",
        "It is under the GNU General Public License, version 3.": "gpl-3",
        "See version 2 of the GNU General Public License.": "gpl-2",
        "See the GNU Lesser General Public License, version 3.": "lgpl-3",
        "(c) Someone. All rights reserved.": "all-rights-reserved",
        "All is well.\nSeats are reserved.\nKnow your rights.": "",
        edited_mit_text: "mit",
    }
    scanned_df = scan_licenses(
        make_documents_df(spark, list(enumerate(expected_labels)))
    )
    actual = collect_sorted_rows(scanned_df, "doc_id", "labels", "score")
    assert [labels for _, labels, _ in actual] == list(expected_labels.values())
    assert [score for *_, score in actual[-3:-1]] == [1, 0] and 0.8 < actual[-1][2] < 1


def test_counts_words_and_phrases_in_edge_case_documents(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "cc by nc"),
        (
            2,
            "x CC_BY.\n\nNC cc cc by nc under the MIT licenses, under\tthe-mit License",
        ),
        (3, "écc by nc under the mİt license cc by"),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        tokens = tokenize(text)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start in range(len(tokens))
            if tokens[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        bounds = min(starts, default=None), max(starts, default=None)
        expected.append((doc_id, len(tokens), len(matches), *bounds, ",".join(labels)))
    assert_rows(
        scan_licenses(make_documents_df(spark, rows)).drop("labels", "score"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="a word in every template"):
        scan_licenses(make_documents_df(spark, []), [Template("none", "none", "--")])
