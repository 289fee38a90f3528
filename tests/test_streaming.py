"""Streaming jobs on small made-up files: exactly-once results across stops and restarts."""

import datetime as dt

from sylvan.session import work_path
from sylvan.streaming import flows as flow_stream
from sylvan.streaming import traces as trace_stream

SCHEMA = "flow_id long, first_seen timestamp_ntz, exported_at timestamp_ntz, Label int, Attack string, x double"
T0 = dt.datetime(2026, 3, 2)


def _batches():
    # Made-up flows: copies across files, a late flow, NaN and infinity values.
    b1 = [(1, T0, T0, 0, "Benign", 1.0), (2, T0, T0, 1, "ddos", float("nan"))]
    b2 = [(2, T0, T0, 1, "ddos", float("nan")), (3, T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=3), 1, "xss", float("inf"))]
    b3 = [(4, T0, T0 + dt.timedelta(hours=5), 0, "Benign", None), (1, T0, T0, 0, "Benign", 1.0)]
    return [b1, b2, b3]


def _land(spark, landing, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk-{i:04d}")


def test_ingest_stores_each_flow_once_across_restarts(spark):
    landing, table, ckpt = (work_path(spark, n) for n in ("landing", "table", "ckpt"))
    batches = _batches()
    schema = spark.createDataFrame([], SCHEMA).schema
    _land(spark, landing, batches[:1])
    flow_stream.start_ingest(flow_stream.flow_stream(spark, f"{landing}/chunk-*", schema), table, ckpt).awaitTermination()
    for i, rows in list(enumerate(batches))[1:]:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk-{i:04d}")
    flow_stream.start_ingest(flow_stream.flow_stream(spark, f"{landing}/chunk-*", schema), table, ckpt).awaitTermination()
    flow_stream.start_ingest(flow_stream.flow_stream(spark, f"{landing}/chunk-*", schema), table, ckpt).awaitTermination()
    got = spark.read.parquet(table)
    assert sorted(r["flow_id"] for r in got.collect()) == [1, 2, 3, 4]
    x = {r["flow_id"]: r["x"] for r in got.collect()}
    assert x[3] == float("inf") and x[2] != x[2] and x[4] is None


def test_hourly_counts_count_each_flow_once(spark):
    landing, table, ckpt = (work_path(spark, n) for n in ("landing", "counts", "ckpt"))
    _land(spark, landing, _batches())
    schema = spark.createDataFrame([], SCHEMA).schema
    result = flow_stream.hourly_class_counts(flow_stream.flow_stream(spark, f"{landing}/chunk-*", schema))
    flow_stream.start_overwrite_table(result, table, ckpt).awaitTermination()
    got = {(r["window_start"], r["attack"]): (r["flows"], r["attack_flows"]) for r in spark.read.parquet(table).collect()}
    assert got == {(T0, "Benign"): (2, 0), (T0, "ddos"): (1, 1), (T0 + dt.timedelta(hours=3), "xss"): (1, 1)}


def test_hourly_counts_survive_a_restart(spark):
    landing, table, ckpt = (work_path(spark, n) for n in ("landing", "counts", "ckpt"))
    batches = _batches()
    schema = spark.createDataFrame([], SCHEMA).schema

    def run():
        result = flow_stream.hourly_class_counts(flow_stream.flow_stream(spark, f"{landing}/chunk-*", schema))
        flow_stream.start_overwrite_table(result, table, ckpt).awaitTermination()

    _land(spark, landing, batches[:1])
    run()
    for i, rows in list(enumerate(batches))[1:]:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/chunk-{i:04d}")
    run()
    run()
    got = {(r["window_start"], r["attack"]): (r["flows"], r["attack_flows"]) for r in spark.read.parquet(table).collect()}
    assert got == {(T0, "Benign"): (2, 0), (T0, "ddos"): (1, 1), (T0 + dt.timedelta(hours=3), "xss"): (1, 1)}


def test_a_flow_behind_the_watermark_is_dropped(spark):
    landing, table, ckpt = (work_path(spark, n) for n in ("landing", "counts", "ckpt"))

    def flow(i, hour, label=0):  # made-up flows
        seen = T0 + dt.timedelta(hours=hour)
        return (i, seen, seen, label, "Benign", 1.0)

    # Flow 5 comes hours late, flow 6 on time, flow 1 twice.
    _land(spark, landing, [[flow(1, 0)], [flow(1, 0), flow(2, 8)], [flow(3, 9)], [flow(5, 1), flow(6, 9, 1)]])
    schema = spark.createDataFrame([], SCHEMA).schema
    for _ in range(2):  # the second start finds nothing new
        result = flow_stream.watermarked_class_counts(flow_stream.flow_stream(spark, f"{landing}/chunk-*", schema))
        flow_stream.start_changes(result, table, ckpt).awaitTermination()
    got = {r["window_start"]: (r["flows"], r["attack_flows"]) for r in flow_stream.latest_counts(spark, table).collect()}
    assert got == {T0: (1, 0), T0 + dt.timedelta(hours=8): (1, 0), T0 + dt.timedelta(hours=9): (2, 1)}


def _on_disk(query):
    query.awaitTermination()
    return all(any(m.startswith("rocksdb") for m in s["customMetrics"]) for s in query.lastProgress["stateOperators"])


def _landed(spark):
    landing = work_path(spark, "landing")
    _land(spark, landing, _batches())
    return flow_stream.flow_stream(spark, f"{landing}/chunk-*", spark.createDataFrame([], SCHEMA).schema)


def test_ingest_keeps_seen_ids_on_disk_and_leaves_the_session_as_it_was(spark):
    assert _on_disk(flow_stream.start_ingest(_landed(spark), work_path(spark, "table"), work_path(spark, "ckpt")))
    assert all(spark.conf.get(key, None) is None for key in flow_stream.ON_DISK)


def test_hourly_counts_keep_seen_ids_on_disk(spark):
    counts = flow_stream.hourly_class_counts(_landed(spark))
    assert _on_disk(flow_stream.start_overwrite_table(counts, work_path(spark, "counts"), work_path(spark, "ckpt")))


def test_appended_results_keep_seen_ids_on_disk(spark):
    unique = _landed(spark).dropDuplicates(["flow_id"]).select("flow_id")
    assert _on_disk(flow_stream.start_append(unique, work_path(spark, "appended"), work_path(spark, "ckpt")))
