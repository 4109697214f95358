"""Test the CLI end to end, from loading a CSV file to recommendations and reports."""

import pytest

from reviewloom import cli
from reviewloom.sources.review_csv import DEFAULT_HEADER
from tests.samples import KITCHEN_REVIEWS


@pytest.mark.usefixtures("spark")
def test_similar_and_report_commands_run_on_loaded_store(tmp_path, capsys):
    lines = [
        f"{product},{title or ''},{price},{user},,{score},"
        for product, title, price, user, score in KITCHEN_REVIEWS
    ]
    (tmp_path / "reviews.csv").write_text("\n".join([DEFAULT_HEADER, *lines]))
    (tmp_path / "stop.txt").write_text("the\nblue\n")
    csv_path, stop_words, store = (
        str(tmp_path / n) for n in ("reviews.csv", "stop.txt", "store")
    )

    cli.main(
        [
            "load",
            csv_path,
            store,
            "--parts",
            "title_vectors",
            "--stop-words",
            stop_words,
        ]
    )
    cli.main(["similar", store, "p1", "--length", "1"])
    stdout = capsys.readouterr().out
    assert "The red mug" in stdout and "Blue Mug" not in stdout

    cli.main(["report", store, str(tmp_path / "report")])
    assert "|14|4|7|" in capsys.readouterr().out.replace(" ", "")


def test_run_command_writes_job_result(spark, small_dir, tmp_path):
    cli.main(["run", "top_products", small_dir, "--result", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


@pytest.mark.usefixtures("spark")
def test_invalid_arguments_exit_with_error_message(small_dir, tmp_path):
    with pytest.raises(SystemExit, match="stores nothing"):
        cli.main(["run", "top_products", small_dir, "--store", str(tmp_path)])
    with pytest.raises(SystemExit, match="No table 'reviews'"):
        cli.main(["recommend", str(tmp_path), "u1"])


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        f"{name}\n    {job.__doc__}" in stdout for name, job in cli.table_jobs().items()
    )
