"""The whole job from files to files. All file contents are made up for the tests."""

import csv
import gzip
import os
from collections import Counter

from scrubline.jobs.file_exports import etl_delivered_files
from scrubline.sources.tables import delivered_files

ISO_HEADER = "Note,Name,Outcome Type,Outcome Subtype,DateTime,MonthYear,Date of Birth"


def iso_file(n):
    types = ["Transfer", "Adoption", "Adoption", "Unknown"]
    rows = [f'"a ""b"", {i}",*R x{i},{types[i % 4]},,2019-05-13 18:20:00,May 2019,2018-01-02' for i in range(n)]
    return "\n".join([ISO_HEADER, *rows]) + "\n"


def written(target):
    """Every output, by file id, as its header and rows, parts taken by name; each part repeats the header."""
    outputs = {}
    for path in sorted(target.glob("version-*/file_id=*/part=*/part-*.txt")):
        with open(path, encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        known = outputs.setdefault(int(path.parts[-3].removeprefix("file_id=")), (header, []))
        assert known[0] == header
        known[1].extend(rows)
    return outputs


def test_written_samples_list_the_largest_type_first(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    rows = etl_delivered_files(spark, base, str(tmp_path)).collect()
    outputs = written(tmp_path)
    assert outputs.keys() <= {r.file_id for r in delivered_files(spark, base).select("file_id").collect()}
    for file_id, (header, lines) in outputs.items():
        own = sorted((r for r in rows if r.file_id == file_id), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(len(own)))
        assert [str(r.row_id) for r in own] == [line[0] for line in lines]
        sizes = Counter(r.outcome_type for r in own)
        order = [(-sizes[r.outcome_type], r.outcome_type) for r in own]
        assert order == sorted(order)
        assert all(line[header.index("Outcome Type")] == r.outcome_type for line, r in zip(lines, own))
