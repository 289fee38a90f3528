"""Edge cases of the building blocks, on small rows built here (including odd rows)."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from sylvan.operators import cleaning, encoding, ordering, profile, quality, sampling
from sylvan.plans.sampling import class_block_folds
from sylvan.sources import landed


def test_median_fill_of_dirty_column(spark):
    inf = float("inf")
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None, float("nan"), inf, -inf])], "id int, x double")
    med = cleaning.collect_medians(df, ["x"])
    assert med == {"x": 2.5}
    filled = cleaning.clean_features(df, ["x"], med).orderBy("id").collect()
    assert [r["x"] for r in filled] == [1.0, 2.0, 3.0, 10.0, 2.5, 2.5, 2.5, 2.5]


def test_median_of_empty_and_single_columns(spark):
    df = spark.createDataFrame([(None, 4), (None, None)], "a double, b int")
    assert cleaning.collect_medians(df, ["a", "b"]) == {"a": None, "b": 4.0}


def test_exact_median_on_many_partitions_matches_sorting(spark):
    values = [float((i * 7919) % 1013) for i in range(5001)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    s = sorted(values)
    n = len(s)
    expected = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert cleaning.collect_medians(df, ["x"])["x"] == expected


def test_frequency_index_ties_in_byte_order(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "z", "z", "B"]], "c string")
    got = {r["value"]: r["index"] for r in encoding.frequency_table(df, ["c"]).collect()}
    assert got == {"z": 0, "B": 1, "a": 2, "b": 3}


def test_byte_order_codes(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "z", "z", "B"]], "c string")
    got = {r["value"]: r["code"] for r in encoding.byte_order_codes(df, "c").collect()}
    assert got == {"B": 0, "a": 1, "b": 2, "z": 3}


def test_budgets():
    assert [sampling.core_budget(c) for c in (1, 2, 3, 7)] == [256000, 256000, 768000, 1792000]
    assert sampling.node_fraction(4, 3974305) == 1.0
    assert sampling.node_base_bytes(4, 3974305) == 3974305
    assert sampling.core_fraction(16, 3974305) == 1.0


def test_positions_split_and_leading_half(spark):
    df = spark.createDataFrame([(i, 100 - i) for i in range(7)], "id int, t int").repartition(3)
    pos = ordering.with_positions(df, ["t", "id"]).collect()
    order = sorted(pos, key=lambda r: r["position"])
    assert [r["id"] for r in order] == [6, 5, 4, 3, 2, 1, 0]
    n = 7
    assert sum(1 for r in pos if r["position"] < n // 2) == 3
    assert sum(1 for r in pos if r["position"] < int(0.8 * n)) == 5


def test_positions_keep_copies_adjacent(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (0, "c"), (2, "b")]
    df = spark.createDataFrame(rows, "k int, v string").repartition(4)
    got = sorted(ordering.with_positions(df, ["k"]).collect(), key=lambda r: r["position"])
    assert [r["k"] for r in got] == [0, 1, 1, 2, 2]
    assert [r["position"] for r in got] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 4, 5, 6, 9])
def test_leading_rows_are_exact_with_copies_at_the_cut(spark, rows):
    keys = [(3, None), (1, "a"), (1, "a"), (2, "b"), (2, "b"), (2, "b"), (None, "z")]
    df = spark.createDataFrame(keys, "k int, v string").withColumn("wide", F.lit("x")).repartition(3)
    got = ordering.mark_leading(df, ["k", "v"], rows, "first").collect()
    ordered = sorted(((r["k"] or 0, r["v"] or "") for r in got))
    assert len(got) == len(keys)
    assert sorted((r["k"] or 0, r["v"] or "") for r in got if r["first"]) == ordered[:rows]


def test_exact_medians_match_sorted_values(spark):
    # Made-up columns: skewed, mostly one value, an even count with a gap, non-finite values, and none at all.
    rows = [
        (i * i % 9973, 0 if i % 5 else i, float(i % 2) * 1000, float("nan") if i % 3 == 0 else float("inf") if i % 3 == 1 else float(i), None)
        for i in range(4000)
    ]
    df = spark.createDataFrame(rows, "a long, b int, c double, d double, e double").repartition(5)
    got = {r["column_name"]: (r["median"], r["n_values"]) for r in cleaning.exact_medians(df, df.columns).collect()}
    for i, c in enumerate(df.columns):
        values = [float(r[i]) for r in rows if r[i] is not None and math.isfinite(r[i])]
        assert got[c] == (statistics.median(values) if values else None, len(values))


def test_prefix_scan_matches_running_values(spark):
    data = [(i, (i * 37) % 11, (i * 13) % 17) for i in range(200)]
    df = spark.createDataFrame(data, "k int, w int, m long").repartition(5)
    got = {r["k"]: (r["w_before"], r["m_before"]) for r in ordering.prefix_scan(df, ["k"], sums=["w"], maxes=["m"]).collect()}
    run_w, run_m = 0, None
    for k, w, m in data:
        assert got[k] == (run_w, run_m)
        run_w += w
        run_m = m if run_m is None else max(run_m, m)


def test_stratified_folds_blocks(spark):
    rows = [("x", i) for i in range(10)] + [("y", i) for i in range(5)]
    df = spark.createDataFrame(rows, "cls string, t int").repartition(3)
    folded = class_block_folds(df, "cls", ["t"], 5).collect()
    for cls, size in (("x", 2), ("y", 1)):
        sizes = [sum(1 for r in folded if r["cls"] == cls and r["fold"] == f) for f in range(5)]
        assert sizes == [size] * 5
    x = sorted((r["t"], r["fold"]) for r in folded if r["cls"] == "x")
    assert [f for _, f in x] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_replicate_and_grow(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "id int")
    assert [sampling.replicate(df, k).count() for k in (1, 2, 8)] == [3, 6, 24]
    grown = sampling.replicate(df, 2).unionByName(sampling.grow(df, 2, 8))
    assert sorted(map(tuple, grown.collect())) == sorted(map(tuple, sampling.replicate(df, 8).collect()))
    with pytest.raises(ValueError):
        sampling.replicate(df, 0)
    with pytest.raises(ValueError):
        sampling.grow(df, 3, 3)


@pytest.mark.parametrize("ks", [[2, 1], [0], [], [1, 1], [1, None]])
def test_invalid_scale_factors(ks):
    with pytest.raises(ValueError):
        sampling.validate_scale_factors(ks)


def test_hash_split_independent_of_partitioning(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = {r["k"] for r in df.repartition(1).where(sampling.is_train("k")).collect()}
    b = {r["k"] for r in df.repartition(9).where(sampling.is_train("k")).collect()}
    assert a == b
    assert 0.65 < len(a) / 2000 < 0.75


def test_missing_counts_nan_but_not_infinity(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), "a"), (float("inf"), None)], "x double, s string")
    got = {r["column_name"]: r["missing"] for r in profile.missing_counts(df).collect()}
    assert got == {"x": 1, "s": 2, "*": 3}


def test_max_abs_tie_goes_to_first_column(spark):
    df = spark.createDataFrame([(-5.0, 5, float("inf")), (1.0, None, None)], "a double, b int, c double")
    row = profile.max_abs(df, ["a", "b", "c"]).collect()[0]
    assert (row["max_abs"], row["column_name"]) == (5.0, "a")
    empty = spark.createDataFrame([(None,)], "a double")
    row = profile.max_abs(empty, ["a"]).collect()[0]
    assert row["max_abs"] is None and row["column_name"] is None


def test_late_flows_against_brute_force(spark):
    import datetime as dt

    base = dt.datetime(2026, 3, 2)
    rows = [
        (1, base + dt.timedelta(hours=5), base + dt.timedelta(hours=5, minutes=1)),
        (2, base + dt.timedelta(hours=1), base + dt.timedelta(hours=6)),
        (3, base + dt.timedelta(hours=4, minutes=30), base + dt.timedelta(hours=6)),
        (3, base + dt.timedelta(hours=4, minutes=30), base + dt.timedelta(hours=6)),
        (4, base, base + dt.timedelta(hours=5, minutes=1)),
    ]
    df = spark.createDataFrame(rows, "flow_id long, first_seen timestamp_ntz, exported_at timestamp_ntz").repartition(3)
    got = {r["flow_id"]: r["behind_seconds"] for r in quality.late_flows(df).collect()}
    distinct = {r[0]: r for r in rows}.values()
    want = {}
    for f, s, e in distinct:
        prior = [s2 for _, s2, e2 in distinct if e2 < e]
        if prior and (max(prior) - s).total_seconds() > 3600:
            want[f] = (max(prior) - s).total_seconds()
    assert got == want == {2: 4 * 3600.0}


def test_census_line_parsing(spark):
    # Made-up landed lines for the test: a good file and a file with a bad header.
    header = "﻿" + ", ".join(landed.CENSUS_HEADER_NAMES)
    good = ["39, ?, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, White, Male, 2174, 0, 40, United-States, <=50K",
            "4O, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, White, Male, 2174, 0, 40, Cuba, >50K.",
            "50, Private, 1, HS-grad",
            "   ",
            ""]
    rows = [("landing/census/a.csv", 1, header)] + [("landing/census/a.csv", i + 2, line) for i, line in enumerate(good)]
    rows += [("landing/census/b.csv", 1, "age, work-class, y"), ("landing/census/b.csv", 2, "39, ?, <=50K")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    valid, quarantine = landed.parse_census_lines(df)
    v = valid.collect()
    assert len(v) == 1 and v[0]["age"] == 39 and v[0]["workclass"] == "?" and v[0]["native_country"] == "United-States"
    q = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantine.collect()}
    assert q == {
        ("landing/census/a.csv", 3): "bad_number",
        ("landing/census/a.csv", 4): "field_count",
        ("landing/census/b.csv", 1): "bad_header",
        ("landing/census/b.csv", 2): "bad_header",
    }


def test_flow_line_parsing(spark):
    # Made-up flow extract lines for the test.
    header = "IPV4_SRC_ADDR,L4_SRC_PORT,PROTOCOL,SRC_TO_DST_SECOND_BYTES,Label,Attack"
    lines = [header, "10.0.0.1,80,6,inf,0,Benign", "10.0.0.2,,17,nan,1,scanning", "10.0.0.3,x,6,1,1,ddos", "10.0.0.4,1", ""]
    df = spark.createDataFrame([("landing/flows/e.csv", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no long, line string")
    valid, quarantine, numeric = landed.parse_flow_lines(df)
    assert numeric == ["L4_SRC_PORT", "PROTOCOL"]
    got = sorted((r["line_no"], r["L4_SRC_PORT"], r["PROTOCOL"], r["Attack"]) for r in valid.collect())
    assert got == [(2, 80, 6, "Benign"), (3, None, 17, "scanning")]
    assert {r["line_no"]: r["reason"] for r in quarantine.collect()} == {4: "bad_number", 5: "field_count"}


def test_file_sizes_count_utf8_bytes(spark):
    df = spark.createDataFrame([("f", 1, "﻿ab"), ("f", 2, "é"), ("g", 1, "")], "file_name string, line_no long, line string")
    got = {r["file_name"]: r["size_bytes"] for r in landed.file_sizes(df).collect()}
    assert got == {"f": (3 + 2 + 1) + (2 + 1), "g": 1}


def test_unknown_counts_and_share(spark):
    df = spark.createDataFrame([(" ? ",), ("?",), ("x",), ("??",)], "c string")
    row = profile.unknown_value_counts(df, ["c"]).collect()[0]
    assert row["unknown"] == 2 and math.isclose(row["share"], 0.5)


def test_time_by_nodes_wide_matches_long_form(spark, small_dir):
    from sylvan.plans import traces

    long = {(r["dataset_size_bytes"], r["number_of_nodes"]): r["mean_training_time_seconds"] for r in traces.time_by_nodes(spark, small_dir).collect()}
    wide = traces.time_by_nodes_wide(spark, small_dir)
    seen = {}
    for r in wide.collect():
        for c in wide.columns[1:]:
            if r[c] is not None:
                seen[(r["dataset_size_bytes"], int(c.split("_")[1]))] = r[c]
    assert seen == long
