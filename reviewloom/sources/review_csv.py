"""Read review CSV files in strict mode (by position) or lenient mode (by header name).

Files are read as text, one record per line, and Spark's CSV parser parses every field of each line.
This keeps large files splittable, preserves the raw text of malformed lines, and makes malformed
record detection independent of downstream column pruning. The lenient reader optionally supports
multi-line records, at the cost of reading each file in a single task.
"""

import csv
from collections.abc import Sequence
from functools import reduce
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewloom.functions.parsing import (
    MISSING_KEY_TOKENS,
    pushdown_barrier,
    is_missing_key,
    normalize_title,
    parse_integer,
)
from reviewloom.operators.cleaning import PAIR_KEYS, parse_numbers
from reviewloom.sources.scratch import materialize

# CSV header names, in their default order, mapped to DataFrame column names.
CSV_COLUMN_MAPPING = {
    "productId": "product_id",
    "title": "title",
    "price": "price",
    "userId": "user_id",
    "helpfulness": "helpfulness",
    "score": "score",
    "timestamp": "raw_time",
}
REQUIRED_COLUMNS = ("productId", "title", "price", "userId", "score")
DEFAULT_HEADER = ",".join(CSV_COLUMN_MAPPING)
FIELDS = list(CSV_COLUMN_MAPPING.values())

# ``seq`` packs the file number into the high bits and the position in the file into the low bits.
LINE_SEQ_BITS = 42
MAX_FILES = 2 ** (63 - LINE_SEQ_BITS) - 1

# Up to this size, broadcasting file names and headers is far cheaper than shuffling the lines.
MAX_BROADCAST_BYTES = 128 * 2**20

# Extra columns whose names collide with these, or with each other, get ``EXTRA_PREFIX``.
_RESERVED_COLUMNS = (
    *FIELDS,
    "seq",
    "review_time",
    "file_name",
    "file_seq",
    "line_seq",
    "line_text",
    "header",
    "record",
    "exported",
    "_price",
    "_score",
    "",
)
EXTRA_PREFIX = "extra_"

_FIELD_AND_COMMA = r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)'

# Spark's CSV parser fails the job on a line with more fields than this.
_MAX_PARSED_FIELDS = 20_480


class HeaderError(ValueError):
    """Raised when a file's header is missing or lacks a required column."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, as ``file_name, line_seq, line_text`` rows."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(*_file_position_columns(), F.col("value").alias("line_text"))


def stream_lines(spark: SparkSession, path: str, batch_bytes: int) -> DataFrame:
    """Stream the files that land in a directory as ``line_text`` rows."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return reader.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", "line_text"
    )


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Parse the seven fields by position and add ``review_time``, skipping blank lines and headers.

    ``malformed`` is ``field_count`` or ``bad_timestamp``, or null for a well-formed line.
    """
    records = _parse_records(lines, F.lit(DEFAULT_HEADER), FIELDS)
    review_time = parse_integer(F.col("record.raw_time")).alias("review_time")
    has_bad_timestamp = F.col("raw_time").isNotNull() & F.col("review_time").isNull()
    malformed_reason = F.when(F.col("_unfit").isNotNull(), "field_count")
    return (
        records.select(*lines.columns, "record.*", pushdown_barrier(review_time))
        .withColumn(
            "malformed", malformed_reason.when(has_bad_timestamp, "bad_timestamp")
        )
        .drop("_unfit")
    )


def read_strict(spark: SparkSession, path: str) -> DataFrame:
    """Read only well-formed records: exactly seven fields, with an empty or integer timestamp."""
    records = parse_by_position(read_lines(spark, path))
    return records.filter("malformed IS NULL").select(*FIELDS[:-1], "review_time")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``: its first non-blank line, or the default if all are blank.

    The header is null if that line contains none of the required columns.
    """
    text = F.col("line_text")
    has_column_name = reduce(or_, map(text.contains, REQUIRED_COLUMNS))
    is_header = has_column_name & text.rlike(
        f'(^|,)"?({"|".join(REQUIRED_COLUMNS)})"?(,|$)'
    )
    group_cols = [
        (F.trim(text) == "").alias("blank"),
        F.when(is_header, text).alias("header"),
    ]
    candidates = lines.groupBy("file_name", *group_cols).agg(
        F.min("line_seq").alias("line_seq")
    )
    first_line = F.min(F.struct("blank", "line_seq", "header"))
    header = F.when(first_line["blank"], DEFAULT_HEADER).otherwise(first_line["header"])
    return candidates.groupBy("file_name").agg(header.alias("header"))


def parse_by_header(
    lines: DataFrame, files: DataFrame, null_tokens: Sequence[str] = MISSING_KEY_TOKENS
) -> DataFrame:
    """Parse lines into named columns using each file's ``header`` from the materialized ``files``.

    Short lines are padded with nulls and extra fields are ignored. Keys matching ``null_tokens``
    become null, titles are trimmed, and prices and scores are parsed. Other columns remain strings.
    """
    layouts = _HeaderLayouts(files)
    records = _parse_records(layouts.attach(lines), F.col("header"), layouts.positions)
    return layouts.bind(records, null_tokens)


def read_lenient(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = MISSING_KEY_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read all records, including malformed ones, with a ``seq`` ordered by file path and line.

    Columns are mapped using each file's own header. Raises ``HeaderError`` if a header lacks a
    required column. With ``multi_line``, quoted fields may contain line breaks. In that mode, an
    unclosed quote consumes the following lines, and large files cannot be split across
    tasks.
    """
    lines = read_lines(spark, path)
    decoded_path = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    file_num = F.row_number().over(Window.orderBy(decoded_path)).cast("bigint")
    error = F.raise_error(
        f"{path} holds more than {MAX_FILES} files; load it in parts."
    )
    file_seq = F.when(
        file_num <= MAX_FILES, F.shiftleft(file_num, LINE_SEQ_BITS)
    ).otherwise(error)
    files = materialize(
        extract_file_headers(lines).withColumn("file_seq", file_seq), "files"
    )
    if multi_line:
        layouts = _HeaderLayouts(files)
        records = layouts.bind(
            _read_multi_line_records(spark, path, layouts), null_tokens
        )
    else:
        records = parse_by_header(lines, files, null_tokens)
    sequenced = records.withColumn("seq", F.col("file_seq") + F.col("line_seq"))
    return sequenced.drop(*lines.columns, *files.columns)


class _HeaderLayouts:
    """Validated field-to-column mappings for each distinct header in the materialized ``files``."""

    def __init__(self, files: DataFrame):
        stats = files.groupBy("header").agg(F.count("*"), F.min("file_name")).collect()
        self._names: dict[str, list[str]] = {}
        for header, _, sample_file in sorted(stats, key=itemgetter(2)) or [
            (DEFAULT_HEADER, 0, "")
        ]:
            self._names[header] = next(csv.reader([header or ""]))
            if missing := [
                name for name in REQUIRED_COLUMNS if name not in self._names[header]
            ]:
                raise HeaderError(
                    f"The header of {sample_file} lacks {', '.join(missing)}."
                )
        size_bytes = sum(
            count * (len(header) + 2 * len(path)) for header, count, path in stats
        )
        self._files = F.broadcast(files) if size_bytes <= MAX_BROADCAST_BYTES else files
        self.positions = [
            f"field_{index}" for index in range(max(map(len, self._names.values())))
        ]

    def attach(self, df: DataFrame) -> DataFrame:
        return df.join(self._files, "file_name")

    def bind(self, records: DataFrame, null_tokens: Sequence[str]) -> DataFrame:
        """Expand each ``record`` struct into named columns according to the row's ``header``."""
        columns = dict(CSV_COLUMN_MAPPING)
        used_names = set(_RESERVED_COLUMNS)
        for name in (name for names in self._names.values() for name in names):
            if name not in columns:
                columns[name] = name
                while columns[name].lower() in used_names:
                    columns[name] = EXTRA_PREFIX + columns[name]
                used_names.add(columns[name].lower())
        aliased_cols = (
            self.field(name).alias(column) for name, column in columns.items()
        )
        keys = {
            key: F.when(~is_missing_key(F.col(key), null_tokens), F.col(key))
            for key in PAIR_KEYS
        }
        parsed = parse_numbers(records.select("*", *aliased_cols).drop("record"))
        return parsed.withColumns({**keys, "title": normalize_title(F.col("title"))})

    def field(self, name: str) -> Column:
        candidates = [
            F.when(
                F.col("header") == header, F.col(f"record.field_{names.index(name)}")
            )
            for header, names in self._names.items()
            if name in names
        ]
        return F.coalesce(*candidates, F.lit(None).cast("string"))


def _file_position_columns() -> list[Column]:
    # A task reads at most one split's worth of bytes, so the split offset plus the row index never
    # reaches the next split's offset. The sum therefore increases monotonically within a file.
    row_in_task = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    line_seq = F.col("_metadata.file_block_start") + row_in_task
    return [F.col("_metadata.file_path").alias("file_name"), line_seq.alias("line_seq")]


def _read_multi_line_records(
    spark: SparkSession, path: str, layouts: _HeaderLayouts
) -> DataFrame:
    """Read multi-line CSV into ``record`` structs, skipping blank records and headers."""
    schema = ", ".join(f"{name} string" for name in layouts.positions)
    raw = spark.read.csv(
        path, schema, escape='"', multiLine=True, recursiveFileLookup=True
    )
    is_blank = (F.trim("field_0") == "") & F.coalesce(*layouts.positions[1:]).isNull()
    records = raw.filter(~is_blank.eqNullSafe(True)).select(
        *_file_position_columns(), F.struct(*layouts.positions).alias("record")
    )
    differs_from_header = (
        ~layouts.field(name).eqNullSafe(name) for name in REQUIRED_COLUMNS
    )
    return layouts.attach(records).filter(reduce(or_, differs_from_header))


def _parse_records(
    lines: DataFrame, header: Column, fields: Sequence[str]
) -> DataFrame:
    """Add a ``record`` struct of string ``fields``, setting ``_unfit`` on a wrong field count."""
    text = F.col("line_text")
    record = F.from_csv(
        _sanitize_line(text, len(fields)),
        ", ".join(f"{name} string" for name in (*fields, "_unfit")),
        {"escape": '"', "columnNameOfCorruptRecord": "_unfit"},
    )
    is_record = (F.trim(text) != "") & (text != header)
    return lines.filter(is_record).select("*", pushdown_barrier(record.alias("record")))


def _sanitize_line(line: Column, width: int) -> Column:
    """Work around two CSV parser edge cases, preserving the first ``width`` fields.

    Lines that could exceed the parser's field limit are truncated to one extra field. An opening
    quote at the very end of a line is closed, since it would otherwise be parsed as a literal.
    """
    truncated = F.regexp_replace(
        line, rf"(?s)\A({_FIELD_AND_COMMA}{{{width}}}).*", "$1"
    )
    line = F.when(F.octet_length(line) >= _MAX_PARSED_FIELDS, truncated).otherwise(line)
    with_closing_quote = F.regexp_replace(line, rf'\A{_FIELD_AND_COMMA}*+"\z', '$0"')
    return F.when(line.endswith('"'), with_closing_quote).otherwise(line)
