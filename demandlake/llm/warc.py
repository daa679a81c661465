"""Pack pages into WARC 1.1 web archives, read and write archive files, and parse their records."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake import files
from demandlake.operators.joins import repartition_across_cores

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_CHUNK_BYTES = 1 << 14
_BLOCK_BYTES = 2 << 20
_MAX_CACHED_BLOCKS = 4

# Approximate uncompressed shard size as a multiple of the archive size, large enough that few archives are undersized.
_ARCHIVES_PER_SHARD = 16
_HEADER_BYTES = 300

# Header lines longer than this are treated as corrupt.
_MAX_LINE_BYTES = 64 << 20


class Record(NamedTuple):
    """A byte range of an archive. ``fields`` (keyed by lowercase name) and ``block`` are None if it can't be parsed."""

    offset: int
    length: int
    fields: dict[str, str] | None
    block: bytes | None

    def is_sound(self) -> bool:
        """Return whether the record was parsed and matches its block digest, if it has one in a supported algorithm."""
        if self.fields is None:
            return False
        algorithm, _, expected = (
            self.fields.get("warc-block-digest", "").lower().partition(":")
        )
        if algorithm not in ("md5", "sha1", "sha256", "sha512"):
            return True
        digest = hashlib.new(algorithm, self.block).digest()
        return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
            digest
        ).decode().lower().rstrip("=")


def build_resource_record(
    page_id: int | None, url: str | None, html: bytes | None, crawled_at: str
) -> bytes:
    """Serialize a page as a WARC resource record with a deterministic, content-derived id.

    Null HTML is treated as empty, and a null URL defaults to ``about:blank``.
    """
    block = html or b""
    digest = hashlib.sha256(html or b"").hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest} {crawled_at}').urn}>",
        "WARC-Date": crawled_at,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "".join(f"\r\n{name}: {value}" for name, value in fields.items())
    return (
        f"WARC/1.1{header}".encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
    )


def _concat_gzip_members(
    members: Iterator[bytes], archive_bytes: int
) -> Iterator[bytes]:
    content = bytearray()
    for member in members:
        content += member
        if len(content) >= archive_bytes:
            yield bytes(content)
            content.clear()
    if content:
        yield bytes(content)


def pack_archives(
    pages: DataFrame, crawled_at: str, archive_bytes: int = 64 << 20
) -> DataFrame:
    """Pack pages (``page_id``, ``url``, ``html``) into ``archive`` and ``content`` rows, one gzip member per record.

    Records are hash-partitioned into shards by id and URL. Each shard is written in id order, rolling over to a new
    archive on reaching ``archive_bytes``. The output is therefore byte-identical regardless of input partitioning, so
    a replica can be rebuilt. Each page becomes one record regardless of size, duplicate rows are preserved, and empty
    input produces no archives.
    """

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("page_id", "url", "html"))
            records = (
                build_resource_record(*page, crawled_at) for page in zip(*columns)
            )
            members = pa.array(
                (gzip.compress(record, compresslevel=1, mtime=0) for record in records),
                pa.binary(),
            )
            yield batch.select(["shard", "page_id"]).append_column("member", members)

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["member"].to_pylist())
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            for index, content in enumerate(
                _concat_gzip_members(map(itemgetter(1), shard_rows), archive_bytes)
            ):
                yield pa.record_batch(
                    {
                        "archive": [f"pages-{shard:05d}-{index:05d}.warc.gz"],
                        "content": [content],
                    }
                )

    pages = pages.select(
        F.col("page_id").cast("long"), "url", F.col("html").cast("binary")
    )
    n_bytes = (
        pages.agg(
            F.sum(F.coalesce(F.length("html"), F.lit(0)) + _HEADER_BYTES)
        ).first()[0]
        or 0
    )
    shard = F.pmod(
        F.xxhash64("page_id", "url"),
        F.lit(n_bytes // (_ARCHIVES_PER_SHARD * archive_bytes) + 1),
    )
    members = pages.withColumn("shard", shard).mapInArrow(
        compress_records, "shard long, page_id long, member binary"
    )
    sorted_members = repartition_across_cores(members, "shard").sortWithinPartitions(
        *members.columns
    )
    return sorted_members.mapInArrow(pack_shards, "archive string, content binary")


def write_archives(archives: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to a file named by ``archive`` and return the number of files written.

    ``folder`` must be new or empty, and on a shared filesystem that Arrow supports. Each file is written under a
    temporary name and renamed when complete, so a failed or retried task leaves no partial archive.
    """
    if files.list_folder(archives.sparkSession, folder):
        raise FileExistsError(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = pyarrow.fs.FileSystem.from_uri(folder)
        filesystem.create_dir(path)
        for batch in batches:
            for name, content in zip(batch["archive"].to_pylist(), batch["content"]):
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer() or b"")
                filesystem.move(temp_path, f"{path}/{quote(name, safe='')}")
            yield batch.select(["archive"])

    return (
        archives.select("archive", "content")
        .mapInArrow(write_partition, "archive string")
        .count()
    )


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Load each replica's non-empty WARC files as ``replica``, ``archive``, ``path``, ``length`` and ``content``.

    ``folders`` maps replica names to paths. A file is read only if ``content`` is used, which Spark limits to 2 GB.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    columns = [
        F.substring_index("path", "/", -1).alias("archive"),
        "path",
        "length",
        "content",
    ]
    replicas = (
        reader.load(path).select(F.lit(name).alias("replica"), *columns)
        for name, path in folders.items()
    )
    return reduce(DataFrame.union, replicas)


class ArchiveReader:
    """Reader for a seekable WARC file, uncompressed or gzipped per record. Holds one record in memory at a time."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self.size = file.seek(0, io.SEEK_END)

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(min(offset, self.size))
        return self._file.read(size)

    def chunks(self, start: int, stop: int) -> Iterator[bytes]:
        return (
            self._read(offset, min(_CHUNK_BYTES, stop - offset))
            for offset in range(start, stop, _CHUNK_BYTES)
        )

    def _plain_record(self, offset: int) -> Record | None:
        if self._read(offset, len(_VERSION_LINES[0])) not in _VERSION_LINES:
            return None
        fields = {}
        while (line := self._file.readline(_MAX_LINE_BYTES)) != b"\r\n":
            if not line.endswith(b"\r\n"):
                return None
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t\r\n")
        if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
            return None
        start = self._file.tell()
        size = int(fields["content-length"])
        if self._read(start + size, len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
            return None
        return Record(
            offset,
            start + size + len(_HEADER_TERMINATOR) - offset,
            fields,
            self._read(start, size),
        )

    def _zipped_record(self, offset: int) -> Record | None:
        decompressor = zlib.decompressobj(wbits=31)
        decompressed = io.BytesIO()
        end = offset
        for chunk in self.chunks(offset, self.size):
            try:
                decompressed.write(decompressor.decompress(chunk))
            except zlib.error:
                return None
            end += len(chunk)
            if decompressor.eof:
                record = ArchiveReader(decompressed)._plain_record(0)
                return record and record._replace(
                    offset=offset, length=end - len(decompressor.unused_data) - offset
                )
        return None

    def first_record(self, start: int, stop: int) -> Record | None:
        """Return the first complete record starting in ``[start, stop)``, even if nested in another record's block."""
        for offset in range(start, stop, _CHUNK_BYTES):
            for match in _RECORD_START_PATTERN.finditer(
                self._read(offset, _CHUNK_BYTES + len(_VERSION_LINES[0]))
            ):
                read_record = (
                    self._zipped_record
                    if match[0] == _GZIP_MAGIC
                    else self._plain_record
                )
                if offset + match.start() < stop and (
                    record := read_record(offset + match.start())
                ):
                    return record
        return None

    def records(self, start: int, stop: int) -> Iterator[Record]:
        """Yield the consecutive records that start in ``[start, stop)``.

        A corrupt byte range is yielded as an unparsed ``Record``, and reading resumes at the next complete record.
        """
        while start < min(stop, self.size):
            record = self.first_record(start, self.size)
            if not record or record.offset > start:
                record = Record(
                    start, (record.offset if record else self.size) - start, None, None
                )
            yield record
            start += record.length


class _BlockCachedFile(io.RawIOBase):
    """A file read in large blocks through an LRU cache, since parsing a record reads the same bytes more than once."""

    def __init__(self, file: pa.NativeFile):
        self._size, self._place = file.size(), 0
        self._block = lru_cache(_MAX_CACHED_BLOCKS)(
            lambda index: file.read_at(_BLOCK_BYTES, index * _BLOCK_BYTES)
        )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._place = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._place, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        block_index, block_offset = divmod(self._place, _BLOCK_BYTES)
        data = self._block(block_index)[block_offset : block_offset + len(buffer)]
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)


@contextmanager
def open_archive(path: str) -> Iterator[ArchiveReader]:
    """Open an archive on an Arrow-supported filesystem, given its path as listed by Spark."""
    filesystem, file_path = pyarrow.fs.FileSystem.from_uri(quote(path, safe=":/@"))
    with filesystem.open_input_file(file_path) as file:
        yield ArchiveReader(io.BufferedReader(_BlockCachedFile(file), 4 * _CHUNK_BYTES))


def split_records(content: bytes) -> Iterator[Record]:
    """Split an archive into records so that every byte belongs to exactly one ``Record``."""
    return ArchiveReader(io.BytesIO(content)).records(0, len(content))
