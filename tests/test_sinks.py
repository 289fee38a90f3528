"""Files and tables the jobs write: the shuffled half as CSV, the census load's tables, the trace store."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from sylvan.plans import landing, traces
from sylvan.session import work_path
from sylvan.sources.landed import CENSUS_HEADER_NAMES, parse_census_lines, parse_flow_lines
from sylvan.sources.tables import read_table
from sylvan.sources.traces import latest_per_step, merge_steps, parse_trace_files
from tests.helpers import bag


def test_census_load_writes_valid_rows_and_quarantine(spark, small_dir):
    path = work_path(spark, "census_load")
    valid = landing.census_csv_load(spark, small_dir, output_path=path)
    quarantine = spark.read.parquet(f"{path}/quarantine")
    expected = landing.census_line_quarantine(spark, small_dir)
    assert bag(quarantine.collect()) == bag(expected.collect())
    lines = read_table(spark, small_dir, "landed_lines").where(F.col("file_name").startswith("landing/census/"))
    keys = valid.select("file_name", "line_no").unionByName(quarantine.select("file_name", "line_no"))
    assert keys.count() == keys.distinct().count()
    assert keys.count() <= lines.count()


def test_trace_store_append_is_idempotent(spark, small_dir):
    path = work_path(spark, "trace_store")
    first = traces.trace_write(spark, small_dir, store_path=path)
    n = first.count()
    again = traces.trace_write(spark, small_dir, store_path=path)
    assert again.count() == n
    raw = read_table(spark, small_dir, "run_traces")
    assert n == raw.select("run_id", "step", "recorded_at").distinct().count()


RECORD = "run_id string, step int, scale_factor int, recorded_at timestamp_ntz"


def test_merge_keeps_other_runs_and_steps(spark):
    path = work_path(spark, "merge")
    at = lambda day: datetime(2026, 3, day)
    rows = lambda *r: spark.createDataFrame([*r], RECORD)
    merge_steps(spark, rows(("007", 0, 1, at(1)), ("007", 1, 2, at(1)), ("b", 0, 1, at(1))), path)
    got = merge_steps(spark, rows(("007", 1, 9, at(2)), ("007", 0, 9, None), ("c", 0, 1, None)), path)
    want = [("007", 0, 1, at(1)), ("007", 1, 9, at(2)), ("b", 0, 1, at(1)), ("c", 0, 1, None)]
    assert sorted(map(tuple, got.collect())) == want


def test_trace_files_with_text_after_the_object_are_invalid(spark):
    step = '{"0": {"accuracy": 0.5, "scale_factor": 1}}'
    bodies = {"good": step, "cut": step[:20], "more": f"{step} rest", "two": f"{step} {step}", "list": f"{step}, {step}"}
    files = spark.createDataFrame([(f"traces/{k}/f.json", None, v) for k, v in bodies.items()], "path string, modified_at timestamp_ntz, body string")
    records, invalid = parse_trace_files(files)
    assert [r["run_id"] for r in records.collect()] == ["good"]
    assert sorted(r["path"].split("/")[1] for r in invalid.collect()) == ["cut", "list", "more", "two"]


def test_blank_lines_and_cells(spark):
    # Made-up landed lines: white space only, and cells that hold a blank.
    header = ", ".join(CENSUS_HEADER_NAMES)
    lines = [("c", 1, header), ("c", 2, "\t"), ("c", 3, " \r"), ("c", 4, "x")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    assert [(r["line_no"], r["reason"]) for r in parse_census_lines(df)[1].collect()] == [(4, "field_count")]
    lines = [("f", 1, "A,B,Attack"), ("f", 2, "1,,x"), ("f", 3, "1, ,x"), ("f", 4, "1,2,x")]
    valid, bad, _ = parse_flow_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert sorted((r["line_no"], r["B"]) for r in valid.collect()) == [(2, None), (4, 2)]
    assert [(r["line_no"], r["reason"]) for r in bad.collect()] == [(3, "bad_number")]


def test_files_with_odd_headers_do_not_stop_the_load(spark):
    """Made-up extracts: a doubled column name, a header of junk and one without the target."""
    lines = [
        ("a", 1, "A,B,Attack"), ("a", 2, "1,2,x"), ("twice", 1, "B,A,A,Attack"), ("twice", 2, "5,6,bad,y"), ("twice", 3, "5,6,y"),
        ("junk", 1, ",".join(f"j{i}" for i in range(5000))), ("junk", 2, "1"), ("none", 1, "A,C"), ("none", 2, "1,2"),
    ]
    valid, bad, numeric = parse_flow_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert numeric == ["A", "B"]
    assert sorted(map(tuple, valid.collect())) == [("a", 2, 1, 2, "x"), ("twice", 2, 6, 5, "y")]
    assert sorted(tuple(r)[:3] for r in bad.collect()) == [("junk", 2, "bad_header"), ("none", 2, "bad_header"), ("twice", 3, "field_count")]
