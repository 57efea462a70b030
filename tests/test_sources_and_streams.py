"""CSV readers, samplers and the streaming jobs on files the tests write themselves."""

import datetime as dt
import os
import tempfile

import pytest
from builders import  requests
from pyspark.sql import functions as F
from civic_analytics.plans import jobs
from civic_analytics.plans.silver import frames_from
from civic_analytics.streaming import demand as demand_stream
from civic_analytics.streaming import resolution as resolution_stream
from civic_analytics.streaming import revisions as revision_stream
from civic_analytics.streaming.common import STATE_STORE, ChangeLog


def write(path, lines):
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_change_log_keeps_the_newest_value_over_snapshots(spark, monkeypatch):
    monkeypatch.setattr(ChangeLog, "FOLD_EVERY", 2)
    folder = tempfile.mkdtemp(prefix="log-")
    log = ChangeLog(folder, "k")
    with pytest.raises(RuntimeError):
        log.read(spark)
    for batch in range(5):
        rows = spark.createDataFrame([("a", batch), (f"only {batch}", 10 * batch)], "k string, v int")
        log.write(rows, batch)
        log.write(rows.limit(0), batch)  # a batch that comes again after a stop changes nothing
    assert {r["k"]: r["v"] for r in log.read(spark).collect()} == {"a": 4} | {f"only {b}": 10 * b for b in range(5)}
    assert len(os.listdir(os.path.join(folder, "snapshots"))) == 2


def test_revision_stream_resumes_and_keeps_latest(spark):
    run = tempfile.mkdtemp(prefix="rev-")
    src = os.path.join(run, "in")
    rows = [(1, "k1", "2026-10-13 10:00:00", "Open", None), (2, " k1 ", "2026-10-14 10:00:00", " closed ", "10/14/2026 09:00:00 AM"),
            (3, "k2", "2026-10-13 10:00:00", "Open", None)]
    late = [(4, "k1", "2026-10-13 12:00:00", "Pending", None), (2, " k1 ", "2026-10-14 10:00:00", " closed ", "10/14/2026 09:00:00 AM"),
            (5, "k2", "2026-10-13 10:00:00", "Assigned", None)]
    schema = "revision_id long, unique_key string, exported_at string, status string, closed_date string"

    def land(batch, name):
        df = spark.createDataFrame(batch, schema).withColumn("exported_at", F.to_timestamp("exported_at"))
        for c in ("resolution_description", "resolution_action_updated_date", "agency"):
            df = df.withColumn(c, F.lit(None).cast("string"))
        df.coalesce(1).write.parquet(os.path.join(src, name))

    out, ck = os.path.join(run, "out"), os.path.join(run, "ck")
    land(rows, "part1")
    revision_stream.start_latest_revisions(spark, src + "/*", out, ck).awaitTermination()
    land(late, "part2")
    revision_stream.start_latest_revisions(spark, src + "/*", out, ck).awaitTermination()
    got = {r["unique_key"]: r for r in revision_stream.read_latest_revisions(spark, out).collect()}
    assert got["k1"]["revision_id"] == 2 and got["k1"]["status"] == "Closed" and got["k1"]["revisions"] == 3
    assert got["k2"]["revision_id"] == 5 and got["k2"]["revisions"] == 2
    # the keys were kept in a store on disk, whose versions are zip files, and the session's own choice is back
    stored = {os.path.splitext(name)[1] for _, _, names in os.walk(os.path.join(ck, "state")) for name in names}
    assert ".zip" in stored and ".delta" not in stored
    assert spark.conf.get(STATE_STORE).endswith("HDFSBackedStateStoreProvider")


def test_a_batch_of_the_demand_stream_has_a_file_for_every_core(spark):
    run, cores = tempfile.mkdtemp(prefix="batches-"), spark.sparkContext.defaultParallelism
    for i in range(cores + 1):
        requests(spark, [{"unique_key": str(i)}]).coalesce(1).write.parquet(os.path.join(run, f"in/{i}"))
    demand_stream.start_demand_stream(spark, run + "/in/*", requests(spark, [{}]).schema, run + "/out", run + "/progress").awaitTermination()
    rows = [spark.read.parquet(f"{run}/out/changes/batch_id={b}").count() for b in range(2)]
    assert rows == [cores, 1]
    assert demand_stream.read_current_demand(spark, run + "/out").agg(F.sum("total_requests")).first()[0] == cores + 1


def test_resolution_streams_take_the_latest_reexport_whichever_comes_first(spark):
    run = tempfile.mkdtemp(prefix="resolution-")
    schema = "revision_id long, unique_key string, exported_at timestamp, status string, closed_date string, borough string"
    when = lambda day: dt.datetime(2026, 11, day)
    closed = "01/15/2024 12:00:00 PM"
    reexports = [
        [(1, " 1 ", when(2), "Closed", closed, "QUEENS"), (9, "77", when(2), "Open", None, "BRONX")],
        [(2, "1", when(1), "Open", None, "BRONX"), (1, " 1 ", when(2), "Closed", closed, "QUEENS"), (3, "2", when(3), "Open", None, None)],
    ]
    batches = [[{"unique_key": "1"}, {"unique_key": "3"}], [{"unique_key": "2"}, {"unique_key": "1"}, {"unique_key": "4", "created_date": "soon"}]]
    for i in range(2):
        requests(spark, batches[i]).coalesce(1).write.parquet(os.path.join(run, f"requests/{i}"))
        spark.createDataFrame(reexports[i], schema).coalesce(1).write.parquet(os.path.join(run, f"reexports/{i}"))
        sources = [os.path.join(run, "requests/*"), requests(spark, [{}]).schema, os.path.join(run, "reexports/*"), spark.createDataFrame([], schema).schema]
        for query in resolution_stream.start_resolution_streams(spark, *sources, os.path.join(run, "out"), os.path.join(run, "progress")):
            query.awaitTermination()
    found = {r["borough"]: (r["total_requests"], r["num_unresolved"], r["avg_hours"]) for r in resolution_stream.read_current_resolution(spark, os.path.join(run, "out")).collect()}
    assert found == {"QUEENS": (1, 0, 4.0), "BROOKLYN": (1, 0, 2.5), None: (1, 1, None)}
