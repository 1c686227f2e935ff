"""Parsing raw CSV lines; every line here is made up for the test."""

from scrubline.sources.csv_text import parse_export_lines

HEADER = "Animal ID,Name,DateTime,MonthYear,Date of Birth,Outcome Type,Outcome Subtype,Animal Type," \
    "Sex upon Outcome,Age upon Outcome,Breed,Color"
HEADER_OLD = "Animal ID,Name,DateTime,Date of Birth,Outcome Type,Outcome Subtype,Animal Type," \
    "Sex upon Outcome,Age upon Outcome,Breed,Color,MonthYear"


def lines_df(spark, files):
    rows = []
    for fid, lines in files.items():
        rows += [(fid, i, l) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")


def test_quoting_multiline_crlf_bom_and_short_records(spark):
    files = {
        1: [
            "\ufeff" + HEADER + "\r",
            'A1,"Max, Jr",01/01/2020 01:00:00 AM,Jan 2020,,Adoption,,Dog,Intact Male,1 year,Mix,"Black\r',
            'see notes"\r',
            "\r",
            'A2,"say ""hi""",NA,Jan 2020\r',
            'A3," edge ",01/02/2020 01:00:00 AM,N/A,01/01/2019,Transfer,"NULL",Cat,x,y,z,w\r',
        ],
        2: [
            HEADER_OLD,
            "A9,Bo,01/01/2020 01:00:00 AM,01/01/2019,Died,,Cat,F,2 years,Mix,Gray,Jan 2020",
        ],
    }
    # the copy of a line is read once
    df = lines_df(spark, files).unionByName(lines_df(spark, {2: files[2]}))
    records, rejected = parse_export_lines(df)
    got = {(r.file_id, r.record_no): r.asDict() for r in records.collect()}
    assert rejected.count() == 0
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (2, 0)]
    r = got[(1, 0)]
    assert r["name"] == "Max, Jr" and r["color"] == "Black\nsee notes" and r["date_of_birth"] is None
    r = got[(1, 1)]
    assert r["name"] == 'say "hi"' and r["datetime"] is None and r["month_year"] == "Jan 2020"
    assert r["outcome_type"] is None and r["color"] is None
    r = got[(1, 2)]
    assert r["name"] == " edge " and r["month_year"] is None and r["outcome_subtype"] is None
    r = got[(2, 0)]
    assert r["month_year"] == "Jan 2020" and r["date_of_birth"] == "01/01/2019" and r["color"] == "Gray"


def test_rejects_long_records_and_bad_headers(spark):
    files = {
        1: [HEADER, "A1,a,b,c,d,e,f,g,h,i,j,k", "A2,a,b,c,d,e,f,g,h,i,j,k,EXTRA", "A3,a,b,c,d,e,f,g,h,i,j,k,X"],
        2: [HEADER.replace("Color", "Colour"), "A1,a,b,c,d,e,f,g,h,i,j,k"],
        3: [HEADER, 'A1,"multi', 'line",b,c,d,e,f,g,h,i,j,k,l'],
        4: [HEADER, "A1,a,b,c,d,e,f,g,h,i,j,k"],
        5: [HEADER, "A1,a,b,c,d,e,f,g,h,i,j,k", 'A2,"never closed,b,c', "d,e,f"],
    }
    records, rejected = parse_export_lines(lines_df(spark, files))
    assert sorted(tuple(r) for r in rejected.collect()) == [
        (1, "long_record", 2), (2, "bad_header", 0), (3, "long_record", 1), (5, "unclosed_quote", 2),
    ]
    assert sorted({r.file_id for r in records.collect()}) == [4]


def test_quotes_headers_and_line_ends(spark):
    quoted = ",".join(f'"{name}"' for name in HEADER.split(","))
    many = '"' + '""' * 10_000 + '"'
    files = {
        1: [quoted, f"A1,{many},b,c,d,e,f,g,h,i,j,k"],
        2: [HEADER, "A1,a,b,c,d,e,f,g,h,i,j,k\r\r"],
        3: [HEADER, "A1,a,b,c,d,e,f,g,h,i,j,k,"],
        4: [HEADER.lower(), "A1,a,b,c,d,e,f,g,h,i,j,k"],
    }
    records, rejected = parse_export_lines(lines_df(spark, files))
    rows = {r["file_id"]: r for r in records.collect()}
    assert rows[1]["name"] == '"' * 10_000
    assert "k\r" in rows[2].asDict().values()
    assert sorted(tuple(r) for r in rejected.collect()) == [(3, "long_record", 1), (4, "bad_header", 0)]
