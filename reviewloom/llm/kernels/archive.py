"""Write and read WARC 1.1 files with one gzip member per record."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs

from reviewloom.llm.kernels.text import SLICE_BYTES, slice_batches

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_TARGET = "about:blank"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Characters that must be percent-encoded when a URI is written to a header line.
UNSAFE_URI_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")

FILE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "records": pa.int64(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcSettings:
    """Archive layout settings. The same pages and settings always produce byte-identical output.

    Shards hold about ``shard_bytes`` of payload, with roughly ``min_shards`` shards or more. The
    writer rolls over to a new file before a record would push its compressed size past
    ``file_bytes``. Identical payloads of at least ``min_revisit_bytes`` are deduplicated. ``date``
    is written to every record.
    """

    file_bytes: int = 10**9
    shard_bytes: int = 4 * 10**9
    min_shards: int = 16
    min_revisit_bytes: int = 1_000
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6


class CorruptArchiveError(ValueError):
    """Raised when a file's contents do not match its headers or the manifest."""


def write_shards(
    batches: Iterable[pa.RecordBatch], location: str, settings: WarcSettings
) -> Iterator[pa.RecordBatch]:
    """Write sorted pages one ``shard`` at a time and yield a manifest row for each file."""
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        fs, directory = _resolve_location(location)
        numbered = _assign_file_numbers(
            _members(shard_pages, settings), settings.file_bytes
        )
        manifest_rows = [
            _write_file(
                fs, directory, f"part-{shard:06d}-{file_number:04d}.warc.gz", members
            )
            for file_number, members in groupby(numbered, itemgetter(0))
        ]
        yield pa.RecordBatch.from_pylist(manifest_rows, FILE_SCHEMA)


def _members(
    pages: Iterable[dict], settings: WarcSettings
) -> Iterator[tuple[int | None, bytes]]:
    for _, duplicates in groupby(pages, itemgetter("page_id", "url", "payload")):
        for duplicate_index, page in enumerate(duplicates):
            record = _build_record(page, duplicate_index, settings.date)
            yield page["page_id"], zlib.compress(
                record, settings.compression_level, wbits=31
            )


def _assign_file_numbers(
    members: Iterable[tuple], max_bytes: int
) -> Iterator[tuple[int, int | None, bytes]]:
    """Assign a file number to each compressed record, rolling over at ``max_bytes``."""
    file_number = size = 0
    for page_id, member in members:
        if size and size + len(member) > max_bytes:
            file_number, size = file_number + 1, 0
        size += len(member)
        yield file_number, page_id, member


def _write_file(fs, directory: str, file_name: str, members: Iterable[tuple]) -> dict:
    """Write to a temporary path, then rename. Task retries are idempotent."""
    temp_path = f"{directory}/_{file_name}.{uuid.uuid4().hex}.open"
    digest = hashlib.sha256()
    entry = {"file": file_name, "bytes": 0, "records": 0}
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for _, page_id, member in members:
            stream.write(member)
            digest.update(member)
            entry.setdefault("first_page_id", page_id)
            entry["last_page_id"] = page_id
            entry["bytes"] += len(member)
            entry["records"] += 1
    fs.move(temp_path, f"{directory}/{file_name}")
    return entry | {"sha256": digest.hexdigest()}


def _build_record(page: dict, duplicate_index: int, date: str) -> bytes:
    """Build a page's WARC record, as a revisit if another row (``holder``) stores its payload."""
    payload = page["payload"]
    original = page["holder"]
    digest = _digest(payload)
    record_id = _record_id(page, digest, duplicate_index)
    is_revisit = original is not None and _record_id(original, digest, 0) != record_id
    block = HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        "Page-ID": page["page_id"],
    }
    if page["url"] != fields["WARC-Target-URI"]:
        fields["Page-URL"] = (
            "none" if page["url"] is None else f"<{quote(page['url'])}>"
        )
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, 0),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _record_id(page: dict, digest: str, duplicate_index: int) -> str:
    name = ascii((page["page_id"], page["url"], digest, duplicate_index))
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _target_uri(url: str | None) -> str:
    return (
        UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else UNKNOWN_TARGET
    )


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_files(
    batches: Iterable[pa.RecordBatch], location: str, with_payload: bool
) -> Iterator[pa.RecordBatch]:
    """Read the files in the manifest rows as ``RECORD_SCHEMA`` batches, verifying each record."""
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        fs, directory = _resolve_location(location)
        records, size, count = [], 0, 0
        with fs.open_input_stream(
            f"{directory}/{entry['file']}", compression=None
        ) as stream:
            for count, (fields, block) in enumerate(
                _parse_records(gzip.GzipFile(fileobj=stream)), start=1
            ):
                records.append(
                    _record_to_row(fields, block, entry["file"], with_payload)
                )
                if (size := size + len(block)) > 4 * SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                    records, size = [], 0
        if count != entry["records"]:
            raise CorruptArchiveError(
                f"{entry['file']} has {count} of {entry['records']} records."
            )
        yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"A record begins with {version[:20]!r}.")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(len(b"\r\n\r\n"))


def _record_to_row(
    fields: dict[str, str], block: bytes, file: str, with_payload: bool
) -> dict:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"]
    if (
        _digest(block) != fields["WARC-Block-Digest"]
        or is_response
        and _digest(payload) != digest
    ):
        raise CorruptArchiveError(
            f"{fields['WARC-Record-ID']} in {file} has a wrong digest."
        )
    url = fields["WARC-Target-URI"]
    if encoded_url := fields.get("Page-URL"):
        url = None if encoded_url == "none" else unquote(encoded_url[1:-1])
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": url,
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "payload_bytes": int(http_header.rpartition(b"Content-Length: ")[2]),
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "file": file,
        "payload": payload if is_response and with_payload else None,
    }


def _resolve_location(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{path}"
    )
