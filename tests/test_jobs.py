"""Jobs whose answers are not a single SQL statement: invariants, bounds and round trips."""

from __future__ import annotations

import json
import math
import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import access, clickstream, devices, text
from quarry.plans.parse import parse_action_lines
from quarry.sources import catalog, files
from quarry.sources.tables import read_table
from quarry.streaming import jobs, runs
from quarry.streaming.sources import topic_stream


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_sample_is_a_tenth_without_repeats_and_repeatable(spark, sf):
    valid = parse_action_lines(read_table(spark, sf, "action_log")).valid
    n = valid.count()
    first = clickstream.sample_actions(spark, sf)
    rows = first.collect()
    assert abs(len(rows) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    assert len({r.line_id for r in rows}) == len(rows)
    full = {r.line_id: r for r in valid.select(*first.columns).collect()}
    assert all(full[r.line_id] == r for r in rows)
    assert sorted(r.line_id for r in clickstream.sample_actions(spark, sf).collect()) == sorted(
        r.line_id for r in rows)


def test_visitor_estimates_within_five_percent(spark, sf):
    estimates = {r.url: (r.hits, r.visitors) for r in access.approx_unique_visitors_per_url(spark, sf).collect()}
    exact = access.request_lines(read_table(spark, sf, "access_log")).groupBy("url").agg(
        F.count(F.lit(1)).alias("hits"), F.countDistinct("client_ip").alias("visitors"))
    for r in exact.collect():
        hits, est = estimates[r.url]
        assert hits == r.hits
        assert abs(est - r.visitors) <= max(0.05 * r.visitors, 0) or est == max(1, r.visitors)


def test_device_attribute_maps_match_python_json(spark, odd):
    got = {(r.part_no, r.log_offset): r for r in devices.device_attribute_map(spark, odd).collect()}
    records = read_table(spark, odd, "topic_records").where("topic = 'devices'").dropDuplicates(
        ["topic", "part_no", "log_offset"]).collect()
    want = {}
    for rec in records:
        try:
            obj = json.loads(rec.msg_value)
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict):
            want[(rec.part_no, rec.log_offset)] = {k: v for k, v in obj.items() if isinstance(v, str)}
    assert set(got) == set(want)
    for key, attrs in want.items():
        r = got[key]
        assert r.attrs == attrs and r.os == attrs.get("os", "unknown") and r.n_attrs == len(attrs)
        assert r.attrs_no_mail == {k: v for k, v in attrs.items() if k != "mail"}


def test_batch_word_counts_add_up_to_running_counts(spark, sf):
    per_batch = runs.stream_batch_word_counts(spark, sf)
    summed = {r.word: r.n for r in per_batch.groupBy("word").agg(F.sum("occurrences").alias("n")).collect()}
    running = {r.word: r.occurrences for r in runs.stream_running_word_counts(spark, sf).collect()}
    assert summed == running


def test_stream_ingest_resumes_without_loss_or_repeats(spark, sf):
    base = tempfile.mkdtemp(prefix="quarry-stream-")
    source = f"{base}/source"
    records = read_table(spark, sf, "topic_records")
    records.where("part_no % 2 = 0").write.parquet(f"{source}/a")
    first = jobs.ingest_records(topic_stream(spark, source, max_files_per_trigger=1,
                                             options={"recursiveFileLookup": "true"}), f"{base}/out")
    assert first.count() == records.where("part_no % 2 = 0").dropDuplicates(
        ["topic", "part_no", "log_offset"]).count()
    records.where("part_no % 2 = 1").write.parquet(f"{source}/b")
    again = jobs.ingest_records(topic_stream(spark, source, max_files_per_trigger=1,
                                             options={"recursiveFileLookup": "true"}), f"{base}/out")
    keys = Counter((r.topic, r.part_no, r.log_offset) for r in again.collect())
    assert max(keys.values()) == 1
    assert len(keys) == records.dropDuplicates(["topic", "part_no", "log_offset"]).count()


def test_keyed_state_folds_batches(spark):
    base = tempfile.mkdtemp(prefix="quarry-state-")
    schema = "key string, v long"
    # made-up rows for the test, in two files that arrive as two batches
    spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], schema).coalesce(1).write.parquet(f"{base}/in/1")
    spark.createDataFrame([("a", 10), ("c", 5)], schema).coalesce(1).write.parquet(f"{base}/in/2")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(f"{base}/in")

    def fold(state, rows: pd.DataFrame):
        total = (state or {"total": 0, "seen": 0})
        return {"total": total["total"] + int(rows["v"].sum()), "seen": total["seen"] + len(rows)}

    out = jobs.keyed_state(stream, "key", fold, "key string, total long, seen long", "total long, seen long")
    from quarry.streaming.sources import read_latest, to_upsert_log

    to_upsert_log(out, f"{base}/log", f"{base}/chk")
    got = {r.key: (r.total, r.seen) for r in read_latest(spark, f"{base}/log", ["key"]).collect()}
    assert got == {"a": (14, 3), "b": (2, 1), "c": (5, 1)}


def test_daily_load_rerun_replaces_its_dates(spark, odd):
    base = tempfile.mkdtemp(prefix="quarry-etl-")
    once = access.load_access_day(spark, odd, f"{base}/t", f"{base}/q").count()
    twice = access.load_access_day(spark, odd, f"{base}/t", f"{base}/q")
    assert twice.count() == once
    assert twice.select("line_id").distinct().count() == once


def test_results_do_not_depend_on_partition_count(spark, odd):
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(sorted(tuple(r) for r in clickstream.hot_category_sessions(spark, odd).collect()))
            results.append(sorted(tuple(r) for r in clickstream.page_transitions(spark, odd).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[2] and results[1] == results[3]


def test_compaction_writes_no_empty_files(spark, odd):
    out = text.compact_small_files(spark, odd)
    files = out.inputFiles()
    assert files and all(os.path.getsize(f.replace("file:", "")) > 0 for f in files)
    assert sorted(tuple(r) for r in out.collect()) == sorted(
        tuple(r) for r in read_table(spark, odd, "text_lines").collect())


def test_inventory_lists_every_written_file(spark, odd):
    listing = text.file_inventory(spark, odd).collect()
    assert listing and all(r.size > 0 for r in listing)
    assert all(os.path.exists(r.path.replace("file:", "")) for r in listing)


def test_region_counts_without_unknown_match_the_inner_range_join(spark, odd):
    raw = read_table(spark, odd, "access_log")
    rules = access.rules(spark, odd)
    without = {r.province: r.hits for r in access.hits_by_region_of(raw, rules, keep_unknown=False).collect()}
    inner = {r.province: r["count"] for r in access.ip_range_matches(spark, odd).groupBy("province").count().collect()}
    assert without == inner and "unknown" not in without


def test_upsert_log_gives_the_current_values(spark):
    from quarry.streaming.sources import read_latest, upsert_batches

    path = tempfile.mkdtemp(prefix="quarry-upsert-") + "/log"
    write = upsert_batches(path)
    schema = "k string, n long"
    # made-up batches of changed totals
    write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    write(spark.createDataFrame([("a", 3)], schema), 1)
    write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    assert {r.k: r.n for r in read_latest(spark, path, ["k"]).collect()} == {"a": 3, "b": 5, "c": 1}
    write(spark.createDataFrame([("a", 4)], schema), 3)
    assert {r.k: r.n for r in read_latest(spark, path, ["k"]).collect()} == {"a": 4, "b": 5, "c": 1}


def test_topic_table_stored_as_a_directory_streams_the_same(spark, odd):
    folder = tempfile.mkdtemp(prefix="quarry-dirtable-")
    read_table(spark, odd, "topic_records").repartition(3).write.parquet(f"{folder}/topic_records.parquet")
    from_dir = {tuple(r) for r in runs.read_topic_records(spark, folder).collect()}
    from_file = {tuple(r) for r in runs.read_topic_records(spark, odd).collect()}
    assert from_dir == from_file


def test_loading_a_table_again_keeps_files_of_the_earlier_load(spark, tmp_path):
    database = catalog.new_database(spark, str(tmp_path))
    for n in (3, 2):
        table = catalog.create_and_load_table(spark, database, "t", "id bigint", spark.range(n), str(tmp_path))
        assert table.count() == n
    assert len(list((tmp_path / f"{database}.db" / "t").iterdir())) == 2


def test_lines_are_numbered_across_splits_of_a_file(spark, tmp_path):
    texts = {"a/long.txt": "".join(f"line {i}\r\n" * (i % 3) + "\n" for i in range(300)), "b.txt": "one\n\ntwo", "c.txt": "",
             "d.txt": "\n"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        found = sorted(tuple(r) for r in files.read_text_lines_numbered(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == sorted((name, i, line) for name, text in texts.items()
                           for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1))
