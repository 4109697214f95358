"""Small input tables for tests. All data is synthetic, including the malformed values and lines."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reviewloom.sources.review_csv import DEFAULT_HEADER
from reviewloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

START_TIME = datetime(2024, 1, 1)

# Small enough to check by hand. Fields: product, title, price, user and score.
KITCHEN_REVIEWS = [
    ("p1", "Red Mug", 10, "u1", 1),
    ("p2", "The red mug", 20, "u1", 3),
    ("p3", "Blue Mug", 30, "u1", 5),
    ("p4", "Blue Plate", 40, "u2", 5),
    ("p4", "Blue Plate", 40, "u3", 3),
    ("p4", "Blue Plate", 40, "u4", 1),
    ("p5", "Steel Pan", 50, "u2", 4),
    ("p5", "Steel Pan", 50, "u3", 4),
    ("p6", None, 60, "u2", 2),
    ("p6", "Late Title", 60, "u3", 3),
    ("p6", "Late Title", 60, "u4", 4),
    ("p7", "A", 70, "u2", 4),
    ("p7", "A", 70, "u3", 4),
    ("p7", "A", 70, "u4", 4),
]

_TITLE_WORDS = "red blue steel oak mug pan lamp desk café набор 12 xl tea_pot large small set".split()
_LONG_TITLE = " ".join(f"word{number}" for number in range(700))
_EDGE_CASE_KEYS = [
    None,
    "",
    "NA",
    "null",
    " p1",
    "P1",
    "U1 ",
    "007",
    "ü",
    "\U0001f600",
    "\uff5e",
]
_EDGE_CASE_TITLES = [
    None,
    "",
    "\t Padded Mug\xa0",
    "the",
    "a - b",
    '12" Pan, "Deep"',
    "back\\slash",
]
_EDGE_CASE_PRICES = [
    None,
    "unknown",
    "0.00",
    "$1,299.50",
    "12,50",
    "9.99 - 9.99",
    "-3",
    ".",
    "9" * 400,
]
_EDGE_CASE_SCORES = [
    None,
    "n/a",
    "6.0",
    "0",
    "4/5",
    "4.0 stars",
    "4.5",
    "4.1",
    "٣",
    "5.",
]
_EDGE_CASE_VOTES = [None, "", "5/2", "1 of 2", "3/3", "0/9", "99999999999/99999999999"]
_EDGE_CASE_TIMESTAMPS = [None, 0, -1, 1_700_000_000_000, 4_102_444_800, 2**63 - 1]


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema such as ``a int, b string``."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_reviews(rows: list[tuple]) -> list[tuple]:
    """Convert rows in the ``KITCHEN_REVIEWS`` format to the review table schema, preserving order."""
    return [
        (seq, product, title, str(price), user, "0/0", str(score), seq)
        for seq, (product, title, price, user, score) in enumerate(rows, start=1)
    ]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Append one Parquet file to each of the given input tables under ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Write to a hidden file, then rename, so a running stream never reads a partial file.
        pq.write_table(make_arrow_table(rows, SCHEMAS[name]), table_dir / ".incoming")
        (table_dir / ".incoming").rename(part_file)
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables with dirty values, duplicates, identical vectors, hot keys and an isolated chain."""
    rng = random.Random(seed)
    titles = {f"p{i}": _generate_title(rng, i) for i in range(70)}
    history = [_generate_review(rng, titles, 60, 80) for _ in range(700)]
    # Many users rate the same three popular products with one of two score patterns.
    history += [
        (f"p{i}", titles[f"p{i}"], "5", f"u{user}", "0/0", score, 1_600_000_000)
        for user in range(60, 110)
        for i, score in enumerate("531" if user % 4 else "542")
    ]
    history += [
        (
            f"link{(step + 1) // 2}",
            "Chain Link",
            "2",
            f"hermit{step // 2}",
            "1/2",
            "4",
            86_399,
        )
        for step in range(12)
    ]
    history += rng.sample(history, 30)
    feed = [
        _generate_feed_message(rng, i, _generate_review(rng, titles, 70, 120))
        for i in range(240)
    ]
    return {
        "reviews": _shuffled(
            rng, [(3 * seq - 5, *row) for seq, row in enumerate(history)]
        ),
        "review_feed": _shuffled(rng, feed + rng.sample(feed, 20)),
        "review_lines": _shuffled(rng, _generate_lines(rng, history)),
        "user_requests": _generate_requests(
            rng, [*(f"u{n}" for n in range(115)), "hermit2"], "unknown"
        ),
        "product_requests": _generate_requests(rng, [*titles, "link3"], "p0"),
        "scored_candidates": [_generate_candidate(rng) for _ in range(500)],
        "stop_words": [("the",), ("for",), ("set",)],
    }


def _generate_title(rng: random.Random, product_index: int) -> str | None:
    if product_index % 5 == 0:
        return rng.choice(["Red Mug for Tea", "red TEA mug"])
    if product_index % 11 == 1:
        return f"{_LONG_TITLE} {rng.choice(_TITLE_WORDS)}"
    return _maybe_edge_case(
        rng,
        " ".join(rng.choices(_TITLE_WORDS, k=rng.randint(1, 5))),
        _EDGE_CASE_TITLES,
        0.15,
    )


def _generate_review(
    rng: random.Random, titles: dict, n_products: int, n_users: int
) -> tuple:
    product = _maybe_edge_case(
        rng, f"p{rng.randrange(n_products)}", ["p0", "p1", "p2"], 0.2
    )
    user = _maybe_edge_case(
        rng, f"u{rng.randrange(n_users)}", ["unknown", "unknown", "u0", "u1"], 0.35
    )
    return (
        _maybe_edge_case(rng, product, _EDGE_CASE_KEYS),
        _maybe_edge_case(rng, titles[product], _EDGE_CASE_TITLES),
        _maybe_edge_case(rng, f"{rng.randint(1, 40)}.99", _EDGE_CASE_PRICES),
        _maybe_edge_case(rng, user, _EDGE_CASE_KEYS),
        _maybe_edge_case(rng, "0/0", _EDGE_CASE_VOTES, 0.4),
        _maybe_edge_case(rng, f"{rng.randint(1, 5)}.0", _EDGE_CASE_SCORES),
        _maybe_edge_case(
            rng, rng.randint(1_690_000_000, 1_700_000_000), _EDGE_CASE_TIMESTAMPS
        ),
    )


def _generate_feed_message(
    rng: random.Random, message_index: int, review: tuple
) -> tuple:
    received_at = START_TIME + timedelta(
        minutes=17 * message_index, microseconds=rng.choice([0, 1, 999_999])
    )
    delay = rng.choice([0, 60, 86_399, 86_400, 86_401, 9_000_000, -1])
    event_time = int(received_at.replace(tzinfo=UTC, microsecond=0).timestamp()) - delay
    return (
        2 * message_index,
        received_at,
        *review[:-1],
        _maybe_edge_case(rng, event_time, _EDGE_CASE_TIMESTAMPS),
    )


def _generate_lines(rng: random.Random, reviews: list[tuple]) -> list[tuple]:
    files = ["b.csv", "a b.csv", "C.csv"]
    lines = [(name, DEFAULT_HEADER) for name in (*files, "header only.csv")]
    for review in reviews:
        buffer = io.StringIO()
        quoting = _maybe_edge_case(rng, csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(review)
        line = buffer.getvalue()
        no_timestamp = line.rpartition(",")[0]
        malformed = [
            "",
            "  ",
            DEFAULT_HEADER,
            f"{line},x",
            line[: len(line) // 2],
            no_timestamp,
            f"{no_timestamp},1.5",
        ]
        lines.append((rng.choice(files), _maybe_edge_case(rng, line, malformed, 0.1)))
    return [(2 * seq, *line) for seq, line in enumerate(lines)]


def _generate_requests(
    rng: random.Random, keys: list[str], hot_key: str
) -> list[tuple]:
    request_keys = [
        *keys,
        *_EDGE_CASE_KEYS,
        *[hot_key] * 30,
        hot_key.upper(),
        f" {keys[5]}\xa0",
    ]
    lengths = [None, None, None, 1, 3, 12, 0, -2, 90, 2**31 - 1]
    rows = [
        (i, START_TIME + timedelta(minutes=13 * i), key, rng.choice(lengths))
        for i, key in enumerate(_shuffled(rng, request_keys))
    ]
    return _shuffled(rng, rows + rng.sample(rows, 15))


def _generate_candidate(rng: random.Random) -> tuple:
    user = _maybe_edge_case(
        rng, f"u{rng.randrange(90)}", [*_EDGE_CASE_KEYS, "unknown"], 0.1
    )
    score = _maybe_edge_case(
        rng, rng.randint(-2, 12) / 10, [None, float("nan"), float("inf")]
    )
    return user, _maybe_edge_case(rng, f"p{rng.randrange(65)}", _EDGE_CASE_KEYS), score


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _shuffled(rng: random.Random, rows: list) -> list:
    return rng.sample(rows, len(rows))
