"""CSV files in ZIP archives: which of them keep their format, and their records.

Archives are split into their members first, still compressed, so that each member is read by
a task of its own.  It is unpacked and parsed piece by piece.
"""

from __future__ import annotations

import codecs
import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_library
from .landing import SELECTED, select_source_files

LOADED = "LOADED"
BROKEN_ARCHIVE = "BROKEN_ARCHIVE"
UNREADABLE = "UNREADABLE"
BAD_ENCODING = "BAD_ENCODING"
BAD_QUOTING = "BAD_QUOTING"
MISSING_HEADER = "MISSING_HEADER"
REPEATED_COLUMN = "REPEATED_COLUMN"
WRONG_HEADER = "WRONG_HEADER"
WRONG_FIELD_COUNT = "WRONG_FIELD_COUNT"
NO_RECORDS = "NO_RECORDS"

PIECE = 1 << 20
BATCH_RECORDS = 2000
LOCAL_HEADER = 30
ENCRYPTED = 1
QUOTED_REST = re.compile(r'((?:[^"]+|"")*+)"')

MEMBER = "archive string, member string, method int, crc long, size long, data binary"


class FormatFault(ValueError):
    """A member breaks the format; the message is its status."""


# ------------------------------------------------------------------ one member

def unpacked(data: bytes, method: int, crc: int, size: int) -> Iterator[bytes]:
    """The bytes of a stored or deflated member, piece by piece; other methods count as unreadable."""
    if data is None or method not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        raise FormatFault(UNREADABLE)
    inflate = zlib.decompressobj(-zlib.MAX_WBITS) if method == zipfile.ZIP_DEFLATED else None
    found_crc = found_size = 0
    for start in range(0, len(data), PIECE):
        left = data[start:start + PIECE]
        while left:
            try:
                piece, left = (inflate.decompress(left, PIECE), inflate.unconsumed_tail) if inflate else (left, b"")
            except zlib.error:
                raise FormatFault(UNREADABLE) from None
            found_crc, found_size = zlib.crc32(piece, found_crc), found_size + len(piece)
            yield piece
    rest = inflate.flush() if inflate else b""
    if (zlib.crc32(rest, found_crc), found_size + len(rest)) != (crc, size):
        raise FormatFault(UNREADABLE)
    yield rest


def text_lines(pieces: Iterator[bytes]) -> Iterator[str]:
    """Lines with their ends, without a leading byte order mark.  Only a line feed ends a line."""
    decoder, begun = codecs.getincrementaldecoder("utf-8-sig")(), []
    try:
        for piece in pieces:
            *whole, last = decoder.decode(piece).split("\n")
            for line in whole:
                yield "".join([*begun, line, "\n"])
                begun = []
            begun.append(last)
        begun.append(decoder.decode(b"", final=True))
    except UnicodeDecodeError:
        for _ in pieces:  # damaged data, if any, is the graver fault
            pass
        raise FormatFault(BAD_ENCODING) from None
    if any(begun):
        yield "".join(begun)


def _without_end(line: str) -> str:
    return line.removesuffix("\n").removesuffix("\r") if line.endswith("\n") else line


def csv_records(lines: Iterator[str]) -> Iterator[list[str]]:
    """The fields of each record.  An empty line is a record with one empty field.

    A quoted field may hold commas, line breaks and doubled quotes; all else is kept as it is.
    """
    fields: list[str] = []
    quoted: list[str] | None = None
    for line in lines:
        if quoted is None and '"' not in line:
            yield _without_end(line).split(",")
            continue
        at = 0
        while True:
            if quoted is not None:
                rest = QUOTED_REST.match(line, at)
                if not rest:
                    quoted.append(line[at:])
                    break
                fields.append("".join([*quoted, rest[1]]).replace('""', '"'))
                quoted, at = None, rest.end()
                if line.startswith(",", at):
                    at += 1
                    continue
                if line[at:] not in ("", "\n", "\r\n"):
                    for _ in lines:  # bytes that aren't text, if any, are the graver fault
                        pass
                    raise FormatFault(BAD_QUOTING)
            elif line.startswith('"', at):
                quoted, at = [], at + 1
                continue
            else:
                comma = line.find(",", at)
                if comma >= 0:
                    fields.append(line[at:comma])
                    at = comma + 1
                    continue
                fields.append(_without_end(line[at:]))
            yield fields
            fields = []
            break
    if quoted is not None:
        raise FormatFault(BAD_QUOTING)


def judge_member(records: Iterable[list[str]], header: list[str]) -> tuple[str, int | None, int | None]:
    """Status, number of the first record with a wrong field count, and number of data records."""
    names, count, bad_row = None, 0, None
    try:
        for row, fields in enumerate(records, 1):
            if row == 1:
                names = fields
            else:
                count += 1
                if bad_row is None and len(fields) != len(header):
                    bad_row = row
    except FormatFault as fault:
        return str(fault), None, None
    if names is None or not all(name.strip() for name in names):
        return MISSING_HEADER, None, None
    if len(set(names)) < len(names):
        return REPEATED_COLUMN, None, None
    if names != list(header):
        return WRONG_HEADER, None, None
    if bad_row is not None:
        return WRONG_FIELD_COUNT, bad_row, None
    return (LOADED, None, count) if count else (NO_RECORDS, None, None)


# ------------------------------------------------------------------ tables

def _packed(content: memoryview, info: zipfile.ZipInfo) -> bytes | None:
    """A member's compressed bytes, or none if its own header is damaged or it is encrypted."""
    head = content[info.header_offset:info.header_offset + LOCAL_HEADER]
    if len(head) < LOCAL_HEADER or head[:4] != b"PK\x03\x04" or info.flag_bits & ENCRYPTED:
        return None
    start = info.header_offset + LOCAL_HEADER + int.from_bytes(head[26:28], "little") + int.from_bytes(head[28:30], "little")
    data = content[start:start + info.compress_size]
    return bytes(data) if len(data) == info.compress_size else None


def archive_members(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """One row per member of each archive, folders included, with its compressed bytes on request.

    An archive that is null or not a complete ZIP file gives one row with a null member.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(*values: object) -> pa.RecordBatch:
            types = (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                              names=["archive", "member", "method", "crc", "size", "data"])

        for batch in batches:
            for archive, cell in zip(batch.column(0).to_pylist(), batch.column(1)):
                content = memoryview(cell.as_buffer() if cell.is_valid else b"").cast("B")
                try:
                    infos = zipfile.ZipFile(io.BytesIO(content)).infolist()
                except zipfile.BadZipFile:
                    yield row(archive, None, None, None, None, None)
                    continue
                for info in infos:
                    yield row(archive, info.filename, info.compress_type, info.CRC, info.file_size,
                              _packed(content, info) if with_data else None)

    ship_library(archives.sparkSession)
    return archives.select("archive", "content").mapInArrow(split, MEMBER)


def _read_members(members: DataFrame, read: Callable[[str, str, Iterator[list[str]]], Iterator[pa.RecordBatch]],
                  schema: str) -> DataFrame:
    """Let ``read`` turn the records of each member into rows; members are spread over all tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                archive, member, *packed = (column[i].as_py() for column in batch.columns)
                yield from read(archive, member, csv_records(text_lines(unpacked(*packed))))

    return members.repartition("archive", "member").select("archive", "member", "data", "method", "crc", "size") \
                  .mapInArrow(run, schema)


def archive_report(archives: DataFrame, header: list[str]) -> DataFrame:
    """One row per archive and distinct member path: ``status``, ``bad_row`` and ``record_count``.

    Members are screened by name like any landing files; the selected ones are read in full.
    ``bad_row`` is the first record without a field for each column (the header is 1);
    ``record_count`` is given for members that keep the format.  An archive that isn't a
    complete ZIP file has a null member.
    """
    def judge(archive: str, member: str, records: Iterator[list[str]]) -> Iterator[pa.RecordBatch]:
        status, bad_row, count = judge_member(records, header)
        yield pa.RecordBatch.from_arrays(
            [pa.array([archive]), pa.array([member]), pa.array([status]), pa.array([bad_row], pa.int64()),
             pa.array([count], pa.int64())], names=["archive", "member", "found", "bad_row", "record_count"])

    listing = archive_members(archives, with_data=False).select("archive", "member")
    screened = select_source_files(listing.where("member is not null"), archive_prefix="").select(
        "archive", "member", "status").distinct()
    selected = screened.where(F.col("status") == SELECTED).select("archive", "member")
    judged = _read_members(archive_members(archives).join(selected, ["archive", "member"], "left_semi"), judge,
                           "archive string, member string, found string, bad_row long, record_count long")
    broken = listing.where("member is null").select("archive", "member", F.lit(BROKEN_ARCHIVE).alias("status"))
    return (screened.join(judged, ["archive", "member"], "left")
            .select("archive", "member", F.coalesce("found", "status").alias("status"), "bad_row", "record_count")
            .unionByName(broken, allowMissingColumns=True))


def archive_records(archives: DataFrame, members: DataFrame, header: list[str]) -> DataFrame:
    """The records of the given members (``archive``, ``member``), which must keep the format.

    Returns ``source_archive``, ``source_file``, ``source_row`` (data starts at 2) and the fields as text.
    """
    names = ["source_archive", "source_file", "source_row", *header]

    def rows(archive: str, member: str, records: Iterator[list[str]]) -> Iterator[pa.RecordBatch]:
        next(records)
        first, waiting = 2, []

        def batch() -> pa.RecordBatch:
            n = len(waiting)
            fields = [pa.array(column, pa.string()) for column in zip(*waiting, strict=True)]
            return pa.RecordBatch.from_arrays(
                [pa.array([archive] * n), pa.array([member] * n), pa.array(range(first, first + n), pa.int64()), *fields], names=names)

        for fields in records:
            waiting.append(fields)
            if len(waiting) == BATCH_RECORDS:
                yield batch()
                first, waiting = first + BATCH_RECORDS, []
        if waiting:
            yield batch()

    wanted = archive_members(archives).join(members, ["archive", "member"], "left_semi")
    schema = ", ".join(["source_archive string", "source_file string", "source_row long", *(f"`{c}` string" for c in header)])
    return _read_members(wanted, rows, schema)
