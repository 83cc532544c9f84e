"""Read monthly ZIP archives. Spark has no ZIP reader, so tasks extract them in Python and emit lines."""

import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from gatehold.schema import FIELDS
from gatehold.sources.files import get_input_files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.zip"}
_ARCHIVE_COLUMNS = (
    "xxhash64(path, modificationTime, length) AS archive_id",
    "substring_index(path, '/', -1) AS file_name",
    "modificationTime AS fetched_at",
    "content AS zip_bytes",
)

_UNPACKED_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "kind": pa.string(),
        "member": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
        "places": pa.list_(pa.int32()),
        "record_id": pa.int64(),
        "digest": pa.string(),
        "n_csv_files": pa.int64(),
        "damage": pa.string(),
        "zip_bytes": pa.binary(),
    }
)
_CHUNK_BYTES = 4 * 1024 * 1024
_HEADERS = [field.header for field in FIELDS]

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ZIP files under a directory into the ``flight_archives`` schema.

    A file gets a new id whenever its length or modification time changes, for example during a download.
    """
    files = spark.read.load(path, "binaryFile", _FILE_SCHEMA, **_FILE_OPTIONS)
    # Spark lists zero-byte files but returns no rows for them.
    listed_paths, nonempty_paths = (
        uris.selectExpr("regexp_replace(uri, ':/+', ':/') AS path")
        for uris in (
            get_input_files(files),
            files.selectExpr("_metadata.file_path AS uri"),
        )
    )
    empty_file_exprs = (
        "path",
        "timestamp_seconds(0) AS modificationTime",
        "0L AS length",
        "binary('') AS content",
    )
    return files.union(
        listed_paths.subtract(nonempty_paths).selectExpr(*empty_file_exprs)
    ).selectExpr(*_ARCHIVE_COLUMNS)


def unpack(archives: DataFrame) -> DataFrame:
    """Extract archives given as ``archive_id``, ``digest`` and ``zip_bytes``, decompressing each once.

    Each archive yields a row of ``kind`` 'line' for every non-header line of its CSV members, then one row of
    ``kind`` 'content' with the CSV member count or, if it is corrupt, the error (``damage``) and raw bytes.
    Corruption may be detected after some lines have been emitted, in which case they must be discarded.

    ``record_id`` increments from an offset derived from the digest, so it depends only on the archive's content.
    ``places`` holds the index of each standard field in the member's header, or null for the standard layout.
    """
    return archives.select("archive_id", "digest", "zip_bytes").mapInArrow(
        _unpack, from_arrow_schema(_UNPACKED_SCHEMA)
    )


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            archive_id, digest, zip_bytes = (scalar.as_py() for scalar in row)
            try:
                yield from _unpack_archive(
                    archive_id, digest, zipfile.ZipFile(io.BytesIO(zip_bytes))
                )
            except _CORRUPT_ARCHIVE_ERRORS as error:
                yield _rows(
                    archive_id,
                    "content",
                    digest=[digest],
                    damage=[ascii(error)],
                    zip_bytes=[zip_bytes],
                )


def _unpack_archive(
    archive_id: int, digest: str, archive: zipfile.ZipFile
) -> Iterator[pa.RecordBatch]:
    next_id = int(digest[:16], 16) >> 2
    n_csv_files = 0
    for member in archive.infolist():
        with archive.open(member) as stream:
            if not member.filename.endswith(".csv"):
                # Read the member to EOF to verify its checksum.
                while stream.read(_CHUNK_BYTES):
                    pass
                continue
            reader = io.TextIOWrapper(stream, "utf-8", errors="replace", newline="\n")
            field_positions = _get_field_positions(reader.readline())
            next_line_no, n_csv_files = 2, n_csv_files + 1
            while lines := reader.readlines(_CHUNK_BYTES):
                yield _rows(
                    archive_id,
                    "line",
                    member=[member.filename] * len(lines),
                    line_no=range(next_line_no, next_line_no + len(lines)),
                    line_text=[
                        line.removesuffix("\n").removesuffix("\r") for line in lines
                    ],
                    places=[field_positions] * len(lines),
                    record_id=range(next_id, next_id + len(lines)),
                )
                next_line_no, next_id = next_line_no + len(lines), next_id + len(lines)
    yield _rows(archive_id, "content", digest=[digest], n_csv_files=[n_csv_files])


def _get_field_positions(header: str) -> list[int] | None:
    """Return each standard field's index in the header (-1 if missing), or None if no field has moved."""
    without_quoted_commas = re.sub(
        '"[^"]*"', lambda match: match[0].replace(",", " "), header
    )
    names = [name.strip('\ufeff "\r\n') for name in without_quoted_commas.split(",")]
    positions = [names.index(name) if name in names else -1 for name in _HEADERS]
    return (
        None
        if all(
            position in (expected, -1) for expected, position in enumerate(positions)
        )
        else positions
    )


def _rows(archive_id: int, kind: str, **columns) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns.update(archive_id=[archive_id] * n_rows, kind=[kind] * n_rows)
    return pa.record_batch(
        [columns.get(f.name, pa.nulls(n_rows, f.type)) for f in _UNPACKED_SCHEMA],
        schema=_UNPACKED_SCHEMA,
    )
