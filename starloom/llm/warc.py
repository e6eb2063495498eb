"""Write and scan WARC 1.1 archives that store each record as a separate gzip member.

Tasks stream the files through PyArrow, so folders must be accessible to PyArrow on every executor.
"""

import hashlib
import io
import math
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import stored_result, encode_utf8
from starloom.llm.tasks import Rows, map_rows
from starloom.sources.folders import Folder

_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_CHUNK_BYTES = 8192
_HEADER_BYTES = 1 << 16
_TARGET_URI_PATTERN = re.compile(rb"\r\nWARC-Target-URI: *([^\r\n]*)", re.IGNORECASE)
_CONTROL_CHAR_PATTERN = re.compile(rb"[\x00-\x20]")


def resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Spark folder URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(folder, safe="/:@"))


@stored_result
def write_archive(
    pages: DataFrame,
    folder: str,
    captured: str,
    file_bytes: int = 1 << 30,
    effort: int = 6,
) -> DataFrame:
    """Write each (page_id, url, html) row as a WARC resource record to a new or empty folder.

    `captured` is the records' ISO timestamp and `effort` is the gzip compression level. Each file
    holds about `file_bytes` of HTML. Output is deterministic, so task retries are idempotent.
    A null url or html is stored as empty, and rows are not deduplicated.
    Returns the record index: file, offset, length and page_id.
    """
    target = Folder(pages.sparkSession, folder).make()
    if target.names():
        raise FileExistsError(f"{folder} isn't empty")
    location = target.path
    encoded = pages.select(
        F.col("page_id").cast("long"), encode_utf8("url"), encode_utf8("html")
    )
    num_files = math.ceil(
        (encoded.agg(F.sum(F.length("html"))).first()[0] or 1) / file_bytes
    )

    def write_files(rows: Rows) -> Rows:
        fs, path = resolve_file_system(location)
        for file_id, file_rows in groupby(rows, itemgetter(0)):
            name = f"{file_id:06d}.warc.gz"
            temp_path = f"{path}/.{uuid4().hex}"
            offset = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                for _, page_id, url, html in file_rows:
                    record = _record(page_id, url, html, captured)
                    length = file.write(zlib.compress(record, effort, _GZIP_FORMAT))
                    yield name, offset, length, page_id
                    offset += length
            fs.move(temp_path, f"{path}/{name}")

    bucketed = encoded.select(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(num_files)).alias("file"), "*"
    )
    sorted_pages = bucketed.repartition("file").sortWithinPartitions(*bucketed.columns)
    return map_rows(
        sorted_pages, write_files, "file string, offset long, length long, page_id long"
    )


def scan_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively scan a folder's `.warc.gz` files and hash each record.

    Returns file, offset, length, digest, url and sound, with rows covering every byte. `sound` is
    true for a record that decompresses and passes its checksum. Each gap between valid records
    becomes one row with `sound` false, so corruption never hides later records.
    """
    location = Folder(spark, folder).path

    def hash_records(rows: Rows) -> Rows:
        fs, path = resolve_file_system(location)
        for (name,) in rows:
            with io.BufferedReader(
                fs.open_input_file(f"{path}/{name}"), 1 << 20
            ) as file:
                for start, end, url in _iter_byte_ranges(file):
                    yield name, start, end - start, _hash_byte_range(
                        file, start, end
                    ), url, url is not None

    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    listing = reader.format("binaryFile").load(location)
    relative_paths = listing.select(
        F.substr("path", F.lit(len(location) + 2)).alias("file")
    )
    schema = "file string, offset long, length long, digest binary, url string, sound boolean"
    return map_rows(relative_paths, hash_records, schema)


def _record(page_id: int | None, url: bytes, html: bytes, captured: str) -> bytes:
    digest = hashlib.sha256(html).hexdigest()
    target_uri = _CONTROL_CHAR_PATTERN.sub(
        lambda match: b"%%%02X" % match[0][0], url
    ).decode(errors="replace")
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid5(NAMESPACE_URL, f'{target_uri} {page_id} {digest}').urn}>",
        f"WARC-Date: {captured}",
        f"WARC-Target-URI: {target_uri}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(html)}",
    )
    return b"%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(header).encode(), html)


def _iter_byte_ranges(file: BinaryIO) -> Iterator[tuple[int, int, str | None]]:
    """Yield (start, end, url) for each valid record and (start, end, None) for each gap."""
    size = file.seek(0, io.SEEK_END)
    last_end = start = 0
    while start < size:
        if record := _read_record_at(file, start):
            if last_end < start:
                yield last_end, start, None
            yield start, *record
            last_end = start = record[0]
        else:
            start = _find_next_gzip_member(file, start + 1, size)
    if last_end < size:
        yield last_end, size, None


def _read_record_at(file: BinaryIO, start: int) -> tuple[int, str] | None:
    """Return the end offset and URL of the record at `start`, or None if it is not valid."""
    file.seek(start)
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    header = b""
    end = start
    while not decompressor.eof and (chunk := file.read(_CHUNK_BYTES)):
        try:
            header += decompressor.decompress(chunk)[: _HEADER_BYTES - len(header)]
        except zlib.error:
            return None
        end += len(chunk) - len(decompressor.unused_data)
    if not (decompressor.eof and header.startswith(b"WARC/")):
        return None
    uri_match = _TARGET_URI_PATTERN.search(header.partition(b"\r\n\r\n")[0])
    return end, uri_match[1].decode(errors="replace") if uri_match else ""


def _find_next_gzip_member(file: BinaryIO, start: int, size: int) -> int:
    """Return the offset of the first gzip magic number at or after `start`, or `size` if none."""
    for offset in range(start, size, _CHUNK_BYTES):
        file.seek(offset)
        index = file.read(_CHUNK_BYTES + len(_GZIP_MAGIC) - 1).find(_GZIP_MAGIC)
        if index >= 0:
            return offset + index
    return size


def _hash_byte_range(file: BinaryIO, start: int, end: int) -> bytes:
    digest = hashlib.sha256()
    file.seek(start)
    for offset in range(start, end, _CHUNK_BYTES):
        digest.update(file.read(min(_CHUNK_BYTES, end - offset)))
    return digest.digest()
