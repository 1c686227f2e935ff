"""Fetching listed export files by URI; the files are written by the test."""

import bz2
import gzip
import io
import lzma
import zipfile

import zstandard

from scrubline.sources.fetch import ingest_listed_files

HEADER = "Animal ID,Name,DateTime,MonthYear,Date of Birth,Outcome Type,Outcome Subtype,Animal Type," \
    "Sex upon Outcome,Age upon Outcome,Breed,Color"
BODY = [
    'A1,"Max, Jr",01/01/2020 01:00:00 AM,Jan 2020,,Adoption,,Dog,Intact Male,1 year,Mix,"Black',
    'see notes"',
    "A2,Bo,02/01/2020 01:00:00 PM,Feb 2020,01/01/2019,Died,,Cat,F,2 years,Mix,Gray",
]


def test_ingest_all_codecs(spark, tmp_path):
    text = ("\r\n".join([HEADER, *BODY]) + "\r\n").encode()
    writers = {
        None: lambda p: p.write_bytes(text),
        "gzip": lambda p: p.write_bytes(gzip.compress(text)),
        "bzip2": lambda p: p.write_bytes(bz2.compress(text)),
        "xz": lambda p: p.write_bytes(lzma.compress(text)),
        "zstd": lambda p: p.write_bytes(zstandard.ZstdCompressor().compress(text)),
        "zip": lambda p: zipfile.ZipFile(p, "w").writestr("part.csv", text),
    }
    suffixes = {None: ".csv", "gzip": ".csv.gz", "bzip2": ".csv.bz2", "xz": ".csv.xz", "zstd": ".csv.zst", "zip": ".zip"}
    listing = []
    for i, (codec, write) in enumerate(writers.items()):
        # Files with the usual suffix, and the same files without one.
        for fid, name in ((i, f"f{i}{suffixes[codec]}"), (10 + i, f"g{i}")):
            write(tmp_path / name)
            listing.append((fid, f"file://{tmp_path / name}", codec))
    listing.append((99, f"file://{tmp_path}/missing.csv", None))
    files = spark.createDataFrame(listing, "file_id bigint, file_uri string, codec string")
    records, failed = ingest_listed_files(files)
    rows = records.collect()
    assert sorted({r.file_id for r in rows}) == [*range(6), *range(10, 16)]
    assert len(rows) == 24
    assert {r.color for r in rows if r.animal_id == "A1"} == {"Black\nsee notes"}
    assert [r.file_id for r in failed.collect()] == [99]


def test_incomplete_and_many_member_files(spark, tmp_path):
    import gzip
    import zipfile

    from scrubline.sources.fetch import _file_lines

    text = b"h\n" + b"".join(b"%d\n" % i for i in range(200_000))
    (tmp_path / "cut.gz").write_bytes(gzip.compress(text)[:-2000])
    with zipfile.ZipFile(tmp_path / "two.zip", "w") as archive:
        archive.writestr("a.csv", "h\n1\n")
        archive.writestr("b.csv", "h\n2\r3\n")
    cut = list(_file_lines(1, io.BytesIO((tmp_path / "cut.gz").read_bytes()), "gzip"))
    assert len(cut) == 1 and cut[0]["error"][0] and cut[0]["line"][0] is None
    two = list(_file_lines(2, io.BytesIO((tmp_path / "two.zip").read_bytes()), "zip"))
    assert [line for frame in two for line in frame["line"]] == ["h", "1", "2\r3"]
