"""Tests for reading, exporting and loading CSV files. The malformed lines are synthetic."""

import csv
import gzip
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from reviewloom import Store
from reviewloom.plans import ingest
from reviewloom.sources import review_csv
from reviewloom.sources.review_csv import DEFAULT_HEADER
from tests.comparing import assert_rows, collect_sorted_rows
from tests.samples import make_df

DIRTY_LINES = [
    "p1, Red Mug ,$10.00,u1,1/2,5.0,100",
    "p1,Red Mug v2,12.00,u1,0/0,1.0,50",
    "p2,Blue Mug,unknown,u1,0/0,4.0,101",
    'p2,Blue Mug,"$1,299.50",u2,0/0,4.0 stars,102',
    "p3,,-3,unknown,0/0,2.5,",
    "p3,Plate,0.00,u2,0/0,3.0,104",
    "p3,Plate,5,u3,0/0,4/5,105",
    ",Plate,5,u3,0/0,3.0,106",
    "",
    DEFAULT_HEADER,
    "p4,Pan,7,u3,0/0,3.0,oops",
    "p4,Pan\\,7,NA,0/0,3.0,108",
    "p4,Pan,7,u4,0/0,2.0",
    "p4,Pan,7,u5,0/0,1.0,109,surplus",
    '" 05","12"" Pan, Deep",9,007,0/0,1,110',
]


def write_csv(path: Path, lines: list[str], header: str = DEFAULT_HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines, ""]), encoding="utf-8")
    return str(path.parent)


@pytest.fixture
def dirty_files(tmp_path) -> str:
    return write_csv(tmp_path / "in" / "reviews.csv", DIRTY_LINES)


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_parser_matches_stdlib_csv_on_truncated_lines(spark):
    rng = random.Random(7)
    fields = ["", "a", " a ", "#", "\\", 'a"', ' "a']
    fields += ['""', '""""', '"a,b"', '"a""b"', '" "', '"\\"']
    full_lines = [
        ",".join(rng.choices(fields, k=rng.randint(6, 8))) for _ in range(300)
    ]
    prefixes = {
        line[:end]
        for line in full_lines
        for end in range(len(line) + 1)
        if line[:end].strip(" ")
    }
    lines_df = make_df(spark, [(prefix,) for prefix in prefixes], "line_text string")

    for record in review_csv.parse_by_position(lines_df).collect():
        expected = [field or None for field in next(csv.reader([record.line_text]))]
        assert [record[name] for name in review_csv.FIELDS] == [*expected, *[None] * 7][
            :7
        ], record
        assert (record.malformed == "field_count") == (len(expected) != 7), record


def test_readers_tolerate_oversized_and_corrupt_lines(spark, tmp_path):
    long_title = "x" * 2_000_000
    lines = [
        "p1,t,1,u,,1,1" + "," * 30_000,
        f'p2,"{long_title}",1,u,,1,"1"',
        "\0",
        '"' * 5_001,
    ]
    path = write_csv(tmp_path / "in" / "a.csv", lines)
    assert collect_sorted_rows(review_csv.read_strict(spark, path), "title") == [
        (long_title,)
    ]
    lenient_df = review_csv.read_lenient(spark, path)
    assert collect_sorted_rows(lenient_df, "user_id") == [
        (None,),
        (None,),
        ("u",),
        ("u",),
    ]


def test_column_pruning_does_not_affect_malformed_line_detection(spark, dirty_files):
    records = review_csv.read_strict(spark, dirty_files)
    assert (
        records.count()
        == len(records.select("title").collect())
        == len(records.collect())
        == 10
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv", ["p1,Mug,2,u1,0/0,5,100"], header=f"\ufeff{DEFAULT_HEADER}"
    )
    write_csv(
        tmp_path / "b.csv",
        ["4,u2,nice,p2,3,Pan"],
        "score,userId,text,productId,price,title",
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(f"{DEFAULT_HEADER}\r\nNA,,,u3\r\n".encode())
    )
    records = review_csv.read_lenient(spark, str(tmp_path)).orderBy("seq")
    assert records.select(
        "product_id", "title", "price", "user_id", "score", "text"
    ).collect() == [
        ("p1", "Mug", 2, "u1", 5, None),
        ("p2", "Pan", 3, "u2", 4, "nice"),
        (None, "", None, "u3", None, None),
    ]


@pytest.mark.usefixtures("tiny_splits")
def test_only_first_non_blank_line_is_used_as_header(spark, tmp_path):
    reordered_header = "userId,title,price,productId,helpfulness,score,timestamp"
    lines = [
        DEFAULT_HEADER,
        *["p,t,1,u,,1,1"] * 40,
        reordered_header,
        *["p,t,1,u,,1,1"] * 40,
    ]
    records = review_csv.read_lenient(
        spark, write_csv(tmp_path / "a.csv", lines, header=" ")
    )
    expected = [("p", "u")] * 80 + [("userId", "productId")]
    assert collect_sorted_rows(records, "product_id", "user_id") == expected


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize("header", ["productId,price,userId,score", "p,t,1,u,,1,1"])
def test_header_missing_required_column_raises(spark, tmp_path, header, multi_line):
    path = write_csv(tmp_path / "lacking.csv", ["p,1,u,1", DEFAULT_HEADER], header)
    with pytest.raises(review_csv.HeaderError, match="lacking.csv lacks.* title"):
        review_csv.read_lenient(spark, path, multi_line=multi_line)


def test_extra_columns_with_conflicting_names_are_renamed(spark, tmp_path):
    header = f"{DEFAULT_HEADER},user_id,Title,file_name,seq,a.b,A.b"
    path = write_csv(tmp_path / "a.csv", ["p,t,1,u,,1,1,2,3,4,5,6,7"], header)
    record = review_csv.read_lenient(spark, path).first().asDict()
    extra_columns = [
        "extra_user_id",
        "extra_Title",
        "extra_file_name",
        "extra_seq",
        "a.b",
        "extra_A.b",
    ]
    assert [record[name] for name in ("user_id", "title", *extra_columns)] == list(
        "ut234567"
    )


def test_multi_line_mode_preserves_newlines_in_quoted_fields(spark, tmp_path):
    lines = [
        'p1,"Blue\n\n""Mug""",2,u1,,5,1',
        "",
        "  ",
        DEFAULT_HEADER,
        "p2,Pan",
        ",,,,,,",
    ]
    write_csv(tmp_path / "a.csv", lines, header=f"\ufeff{DEFAULT_HEADER}")
    reordered_header = "score,userId,price,title,productId"
    write_csv(tmp_path / "b.csv", ['4,u2,3," A,\nB ",p3,surplus'], reordered_header)
    records = review_csv.read_lenient(spark, str(tmp_path), multi_line=True).orderBy(
        "seq"
    )
    assert records.select("product_id", "title", "user_id", "score").collect() == [
        ("p1", 'Blue\n\n"Mug"', "u1", 5),
        ("p2", "Pan", None, None),
        (None, "", None, None),
        ("p3", "A,\nB", "u2", 4),
    ]


@pytest.mark.usefixtures("tiny_splits")
def test_record_order_is_preserved_across_input_splits(spark, tmp_path):
    file_names = sorted(["b.csv", "B.csv", "a b.csv", "a!.csv", "a+.csv"])
    for index, name in enumerate(file_names):
        write_csv(
            tmp_path / name, [f"p,t,{index * 50 + line},u,,1,1" for line in range(50)]
        )
    records = review_csv.read_lenient(spark, str(tmp_path)).orderBy("seq")
    assert [record.price for record in records.collect()] == list(range(250))


def test_export_overwrites_previous_output_and_decodes_to_source_rows(
    spark, dirty_files, tmp_path
):
    output_path = str(tmp_path / "export")
    ingest.export_reviews(
        spark, write_csv(tmp_path / "old" / "a.csv", ["p9,t,1,u9,,1,1"]), output_path
    )
    decoded_df = ingest.decode_reviews(
        ingest.export_reviews(spark, dirty_files, output_path)
    )
    assert_rows(
        decoded_df,
        [
            (" 05", "007", 0, 0, 1.0, '12" Pan, Deep', 9.0, 110),
            ("p1", "u1", 1, 2, 5.0, " Red Mug ", 10.0, 100),
            ("p1", "u1", 1, 2, 1.0, "Red Mug v2", 12.0, 50),
            ("p2", "u2", 2, 3, 4.0, "Blue Mug", 1299.5, 102),
            ("p3", "unknown", 3, 4, 2.5, None, 3.0, None),
            ("p4", "NA", 4, 1, 3.0, "Pan\\", 7.0, 108),
        ],
    )
    part_files = tmp_path.glob("export*/*.csv")
    headers = {
        part.parent.name: part.read_text().splitlines()[0] for part in part_files
    }
    assert headers == {
        "export": "productId,userId,score,title,price,timestamp",
        "export_user_mapping": "userId,userNumericId",
        "export_product_mapping": "productId,productNumericId",
    }
    assert ("p1", 2, 1, 3.0, 11.0) in collect_sorted_rows(
        ingest.summarise_export(spark, output_path)
    )


def test_export_round_trips_special_characters(spark, tmp_path):
    texts = {"".join(chars) for chars in product(["", *'",\\ \t#é'], repeat=3)}
    quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
    path = write_csv(
        tmp_path / "in" / "a.csv", [f"{text},{text},1,{text},,1," for text in quoted]
    )
    decoded_df = ingest.decode_reviews(
        ingest.export_reviews(spark, path, str(tmp_path / "export"))
    )
    assert_rows(
        decoded_df.select("product_id", "title", "user_id"),
        [(t, t, t) for t in texts if t],
    )


def test_duplicate_numeric_id_in_mapping_raises(spark, dirty_files, tmp_path):
    ingest.export_reviews(spark, dirty_files, str(tmp_path / "export"))
    write_csv(
        tmp_path / "export_user_mapping" / "stray.csv", ["u9,0"], "userId,userNumericId"
    )
    with pytest.raises(ValueError, match="user id 0 decodes to 2 keys"):
        ingest.summarise_export(spark, str(tmp_path / "export"))


def test_export_rejects_output_path_overlapping_input(spark, dirty_files, tmp_path):
    for output_path in (dirty_files, f"{dirty_files}/export", str(tmp_path)):
        with pytest.raises(ValueError, match="overlaps"):
            ingest.export_reviews(spark, dirty_files, output_path)
    assert Path(dirty_files, "reviews.csv").exists()


def test_load_keeps_first_valid_review_per_user_and_product(store, dirty_files):
    ingest.load_store(store, dirty_files)
    assert_rows(
        ingest.read_loaded_reviews(store),
        [
            ("p1", "u1", 0, 0, "Red Mug", 10.0, 5.0, 1, 5.0),
            ("p2", "u2", 1, 1, "Blue Mug", 1299.5, 4.0, 1, 4.0),
            ("p3", "unknown", 2, 2, "", 3.0, 2.5, 1, 2.5),
            ("p4", "u3", 3, 3, "Pan", 7.0, 3.0, 3, 2.0),
            ("p4", "u4", 3, 4, "Pan", 7.0, 2.0, 3, 2.0),
            ("p4", "u5", 3, 5, "Pan", 7.0, 1.0, 3, 2.0),
            (" 05", "007", 4, 6, '12" Pan, Deep', 9.0, 1.0, 1, 1.0),
        ],
    )


def test_header_only_files_produce_empty_outputs(spark, store, tmp_path):
    path = write_csv(tmp_path / "in" / "a.csv", [])
    ingest.load_store(store, path)
    assert ingest.read_loaded_reviews(store).isEmpty()
    assert ingest.export_reviews(
        spark, path, str(tmp_path / "export")
    ).reviews.isEmpty()


def test_failed_load_is_logged_and_publishes_nothing(spark, store, tmp_path, caplog):
    with pytest.raises(AnalysisException):
        ingest.load_store(store, str(tmp_path / "nowhere"))
    assert "nowhere" in caplog.text
    assert Store(spark, store.location).version == 0
