"""Tests for streaming jobs with out-of-order input, multiple micro-batches, and restarts."""

import time
from pathlib import Path

import pytest

from reviewloom import Store
from reviewloom.operators.search import sparse
from reviewloom.sources.review_csv import DEFAULT_HEADER
from reviewloom.streaming import (
    pairs,
    reviews,
)
from tests import samples
from tests.comparing import collect_sorted_rows


def simulate_lost_commit(output_dir: Path, batch: int) -> None:
    """Delete a batch's commit file to simulate a stop between writing and committing the batch."""
    (commit_file,) = output_dir.glob(f"**/commits/{batch}")
    commit_file.unlink()
    commit_file.with_name(f".{batch}.crc").unlink(missing_ok=True)


def wait_for_version(spark, location: str, version: int, queries: list) -> Store:
    deadline = time.monotonic() + 180
    while (store := Store(spark, location)).version < version:
        assert time.monotonic() < deadline and not any(
            q.awaitTermination(0.2) for q in queries
        )
    return store


def test_product_stats_exclude_superseded_reviews(spark, tmp_path):
    def make_event(seq: int, user: str, title: str, price: str, score: str) -> tuple:
        return seq, samples.START_TIME, "new", title, price, user, "0/0", score, 1

    # The first price is a deliberate outlier. Its review is superseded twice, then redelivered.
    outlier = make_event(9, "a", "Late", "9" * 40, "1")
    final = make_event(2, "a", " Jug ", "3", "5")
    batches = [
        [outlier, make_event(8, "b", "Pot", "1", "4")],
        [make_event(5, "a", "Can", "70", "2")],
    ]
    history = samples.make_raw_reviews(samples.KITCHEN_REVIEWS)
    output_dir = str(tmp_path / "output")
    data_dir = samples.write_tables(tmp_path, {"reviews": history})
    for batch in [*batches, [final], [outlier, final]]:
        samples.write_tables(tmp_path, {"review_feed": batch})
        stats_df = reviews.stream_product_stats(spark, data_dir, output_dir).filter(
            "product_id = 'new'"
        )
    assert collect_sorted_rows(
        stats_df, "title", "price", "review_count", "avg_score"
    ) == [("Jug", 2, 2, 4.5)]
    log_df = Store(spark, output_dir).read("feed_reviews")
    assert collect_sorted_rows(log_df, "feed_seq") == [(2,), (5,), (8,), (9,)]


def test_pair_log_scan_starts_at_superseded_review(spark, store, capsys):
    def make_changes_df(*rows: tuple):
        schema = "product_id string, user_id string, seq long, counted_at long, known_since long"
        return spark.createDataFrame(rows, schema)

    store.publish(
        "log", make_changes_df(("p", "a", 7, 100, None), ("p", "b", 8, 200, None))
    )
    inserts_df = make_changes_df(("p", "c", 9, 300, None))
    updates_df = make_changes_df(("p", "b", 1, 300, 200))
    assert not pairs.get_superseded_records(
        store, "log", inserts_df, "seq"
    ).inputFiles()
    superseded_df = pairs.get_superseded_records(store, "log", updates_df, "seq")
    superseded_df.explain("formatted")
    assert "GreaterThanOrEqual(counted_at,200)" in capsys.readouterr().out
    assert collect_sorted_rows(superseded_df, "user_id", "seq") == [("b", 8)]


def test_files_are_cleaned_exactly_once_across_restart(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def write_and_clean_files(*products: str) -> None:
        for product in products:
            # The second and third lines are deliberately invalid.
            lines = [
                f"{product},Mug,2,NA,,5,1",
                f"{product},Mug,2,u,,9,1",
                f"{product},Mug",
            ]
            (input_dir / f"{product}.csv").write_text(
                "\n".join([DEFAULT_HEADER, *lines])
            )
        reviews.clean_files(
            spark, str(input_dir), str(output_dir), batch_bytes=1
        ).awaitTermination()

    write_and_clean_files("p1", "p2")
    simulate_lost_commit(output_dir, batch=1)
    write_and_clean_files("p3")
    expected = [(product, "NA", 5, "Mug", 2, 1) for product in ("p1", "p2", "p3")]
    assert (
        collect_sorted_rows(reviews.read_cleaned_reviews(spark, str(output_dir)))
        == expected
    )
