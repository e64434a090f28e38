"""CSV members of ZIP archives, on archives made up for the test with one fault each."""

from __future__ import annotations

import io
import zipfile

import pytest

from tessera import registry as R
from tessera.plans import telemetry as T
from tessera.sources.archives import archive_records, archive_report
from tessera.sources.tables import TableStore

HEADER = ["id", "name", "note"]
ARCHIVE = "archive string, content binary, extra string"
HEAD = b"id,name,note\n"

# Member text, expected status, first bad record and number of data records.
MEMBERS = {
    "20200101.csv": (HEAD + b"1,a,b\n2,,c", "LOADED", None, 2),
    "20200102.csv": (b"\xef\xbb\xbfid,name,note\r\n1, a ,\"x, \"\"y\"\"\r\nz\"\r\n", "LOADED", None, 1),
    "20200103.csv": (b"id,note,name\n1,a,b\n", "WRONG_HEADER", None, None),
    "20200104.csv": (b"id,name,name\n1,a,b\n", "REPEATED_COLUMN", None, None),
    "20200105.csv": (b"id,,note\n1,a\n", "MISSING_HEADER", None, None),
    "20200106.csv": (b"", "MISSING_HEADER", None, None),
    "20200107.csv": (HEAD + b"1,a,\"b\nc\"\n2,a\n3\n", "WRONG_FIELD_COUNT", 3, None),
    "20200108.csv": (HEAD + b"1,a,b\n\n2,a,b\n", "WRONG_FIELD_COUNT", 3, None),
    "20200109.csv": (HEAD + b"1,a,\"b\n2,a,b\n", "BAD_QUOTING", None, None),
    "20200110.csv": (HEAD + b"1,\"a\" ,b\n2,a,b\n", "BAD_QUOTING", None, None),
    "20200111.csv": (HEAD + b"1,\"a\"x,b\n2,\xff,b\n", "BAD_ENCODING", None, None),
    "20200112.csv": (HEAD, "NO_RECORDS", None, None),
    "20200113.CSV": (HEAD + b"1,5\" disk,\xc3\xa9\n" * 1, "LOADED", None, 1),
    "20200114_partial.csv": (HEAD + b"1,a,b\n", "ERROR_UNDATED", None, None),
    "20200115.csv": (HEAD + b"1,a,b\n", "ERROR_DUPLICATE_DAY", None, None),
    "retry/20200115.csv": (HEAD + b"1,a,b\n", "ERROR_DUPLICATE_DAY", None, None),
    "folder/": (b"", "SKIPPED", None, None),
    "__MACOSX/20200116.csv": (HEAD, "SKIPPED", None, None),
    "20200117.csv": (HEAD + b"".join(b"%d,%d,\n" % (i, i * i) for i in range(300_000)), "LOADED", None, 300_000),
}


def packed(members, method=zipfile.ZIP_DEFLATED):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", method) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return file.getvalue()


def reported(spark, rows):
    report = archive_report(spark.createDataFrame([(*row, "x") for row in rows], ARCHIVE), HEADER).collect()
    assert len({r[:2] for r in report}) == len(report)
    return {(r.archive, r.member): tuple(r)[2:] for r in report}


@pytest.mark.parametrize("method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED])
def test_each_fault_is_reported(spark, method):
    found = reported(spark, [("a.zip", packed({name: row[0] for name, row in MEMBERS.items()}, method))])
    assert found == {("a.zip", name): row[1:] for name, row in MEMBERS.items()}


def test_damaged_archives(spark):
    whole = packed({"20200101.csv": HEAD + b"1,a,b\n", "20200102.csv": HEAD + b"1,a,b\n"}, zipfile.ZIP_STORED)
    damaged = whole.replace(b"1,a,b", b"1,\xff,b", 1)
    found = reported(spark, [("cut.zip", whole[:-30]), ("none.zip", None), ("bad.zip", damaged), ("empty.zip", packed({}))])
    assert found == {("cut.zip", None): ("BROKEN_ARCHIVE", None, None), ("none.zip", None): ("BROKEN_ARCHIVE", None, None),
                     ("bad.zip", "20200101.csv"): ("UNREADABLE", None, None), ("bad.zip", "20200102.csv"): ("LOADED", None, 1)}
    assert reported(spark, []) == {}


def test_field_text_is_kept(spark):
    archives = spark.createDataFrame([("a.zip", packed({name: row[0] for name, row in MEMBERS.items()}), "x")], ARCHIVE)
    names = ["20200102.csv", "20200113.CSV", "20200117.csv"]
    records = archive_records(archives, spark.createDataFrame([("a.zip", n) for n in names], "archive string, member string"), HEADER)
    found = {tuple(r)[1:] for r in records.where("source_file != '20200117.csv' or source_row in (2, 2002, 300001)").collect()}
    assert found == {("20200102.csv", 2, "1", " a ", 'x, "y"\r\nz'), ("20200113.CSV", 2, "1", '5" disk', "é"),
                     ("20200117.csv", 2, "0", "0", ""), ("20200117.csv", 2002, "2000", "4000000", ""),
                     ("20200117.csv", 300001, "299999", str(299999 ** 2), "")}


def test_loading_again_changes_nothing(spark, tmp_path):
    line = ",".join(["7", "20200101", "MC1", *["1"] * (len(R.CSV_COLUMNS) - 3)])
    text = "\n".join([",".join(R.CSV_COLUMNS), line, line])
    archives = spark.createDataFrame([("a.zip", packed({"t/20200101.CSV": text, "t/20200102.csv": text[:-9]}), "x")], ARCHIVE)
    store = TableStore(spark, str(tmp_path))
    first = sorted(T.load_archives(store, archives)[0].drop("raw_record").collect())
    assert [(r.source_file, r.source_row, str(r.source_date)) for r in first] == [
        ("t/20200101.CSV", 2, "2020-01-01"), ("t/20200101.CSV", 3, "2020-01-01")]
    again, report = T.load_archives(store, archives)
    assert sorted(again.drop("raw_record").collect()) == first
    assert report.where("status = 'WRONG_FIELD_COUNT'").count() == 1
