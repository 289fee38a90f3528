"""Training on labelled files of the user's own layout."""

import pytest
from sylvan.sources.landed import parse_labelled_lines
from sylvan.sources.traces import TraceStore

# Made-up files: a byte order mark, another column order, and one line for each reason to set it aside.
FILES = {
    "a.csv": ["\ufeffcolour|size|kind|note", "red|1.5|x|n", "|2e1|y|", "red|-.5||n", "red|1", "red|NaN|x|n", "red||x|n", "red| 1|x|n", "red|1e999|x|n", ""],
    "b.csv": ["kind|size|colour", "y|+7.|blue"],
}


def _lines(spark, files):
    return spark.createDataFrame([(f, i, t) for f, x in files.items() for i, t in enumerate(x, 1)], "file_name string, line_no long, line string")


def test_lines_are_read_by_each_files_own_header(spark):
    valid, quarantine = parse_labelled_lines(_lines(spark, FILES), "|", "kind", ["colour"], ["size"])
    assert sorted(map(tuple, valid.collect()), key=lambda r: r[:2]) == [
        ("a.csv", 2, "x", "red", 1.5), ("a.csv", 3, "y", "", 20.0), ("a.csv", 7, "x", "red", None), ("b.csv", 2, "y", "blue", 7.0),
    ]
    assert {(r["line_no"], r["reason"]) for r in quarantine.collect()} == {
        (4, "no_target"), (5, "field_count"), (6, "bad_number"), (8, "bad_number"), (9, "bad_number"), (10, "field_count"),
    }


def test_a_header_without_a_declared_column_fails(spark):
    with pytest.raises(ValueError, match="note"):
        parse_labelled_lines(_lines(spark, FILES), "|", "kind", ["note"], ["size"])
