"""Streams over several files, stopped and restarted, equal one batch run."""

import os

from pyspark.sql import functions as F

from shopflow.entities import ENTITIES
from shopflow.plans import streams as st
from shopflow.streaming import jobs, payments
from tests.compare import assert_same

PARTS = 4


def _write_parts(spark, sf_dir, folder, parts):
    msgs = spark.read.parquet(f"{sf_dir}/topic_messages.parquet")
    tagged = msgs.withColumn("_part", F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(PARTS)))
    for p in parts:
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def _staged_run(spark, sf_dir, run, root):
    root = str(root)
    source = os.path.join(root, "source")
    out = os.path.join(root, "out")
    _write_parts(spark, sf_dir, source, [0, 1])
    run(f"{source}/*", out)
    _write_parts(spark, sf_dir, source, [2, 3])
    return run(f"{source}/*", out)


def test_keyed_tables_survive_restart(spark, sf_dir, duck, tmp_path):
    def run(src, out):
        paths = jobs.upsert_keyed_tables(spark, src, out, ENTITIES, max_files_per_trigger=1)
        return jobs.keyed_positions(spark, paths)
    assert_same(_staged_run(spark, sf_dir, run, tmp_path), duck, st.STREAM_TO_KEYED_TABLES_SQL)


def test_event_counts_survive_restart(spark, sf_dir, duck, tmp_path):
    def run(src, out):
        return jobs.event_name_counts(spark, src, out, max_files_per_trigger=1)
    assert_same(_staged_run(spark, sf_dir, run, tmp_path), duck, st.STREAM_EVENT_NAME_COUNTS_SQL)


def test_fan_out_adds_no_duplicates_on_rerun(spark, sf_dir, duck, tmp_path):
    def run(src, out):
        return jobs.fan_out_by_topic(spark, src, out, max_files_per_trigger=1)
    result = _staged_run(spark, sf_dir, run, tmp_path)
    assert_same(result, duck, st.STREAM_FAN_OUT_BY_TOPIC_SQL)


def test_landing_neither_loses_nor_repeats(spark, sf_dir, duck, tmp_path):
    def run(src, out):
        return jobs.ingest_landing(spark, src, out, max_files_per_trigger=1)
    landed = _staged_run(spark, sf_dir, run, tmp_path)
    keys = landed.select("topic", "partition", "offset")
    want = ("SELECT topic, partition, \"offset\" FROM topic_messages WHERE topic IN "
            "('customer', 'product', 'transactions', 'click_stream') AND CASE WHEN json_valid(decode(value)) "
            "THEN json_type(decode(value)) = 'OBJECT' ELSE FALSE END")
    assert_same(keys, duck, want)


def test_click_sessions_survive_restart(spark, sf_dir, duck, tmp_path):
    def run(src, out):
        return jobs.click_sessions(spark, src, out, max_files_per_trigger=1)
    assert_same(_staged_run(spark, sf_dir, run, tmp_path), duck, st.STREAM_CLICK_SESSIONS_KEYED_SQL)


def test_stream_type_rules_on_made_up_messages(spark, tmp_path):
    import datetime as dt
    # Made-up click messages: odd types, an empty key, a truncated value, an unknown topic.
    t0 = dt.datetime(2020, 1, 1)
    vals = ['{"session_id": "s1", "event_name": "CLICK"}', '{"session_id": "s1", "event_name": 5}',
            '{"session_id": 7, "event_name": "VIEW"}', '{"session_id": "", "event_name": "VIEW"}',
            '{"session_id": "s2", "event_name": "VIEW", "event_id": "e"', '{"session_id": "s2"}']
    rows = [("click_stream", 0, i, None, v.encode(), t0 + dt.timedelta(seconds=i)) for i, v in enumerate(vals)]
    rows.append(("click-stream", 0, 0, None, vals[0].encode(), t0))
    src = str(tmp_path / "src")
    spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                "timestamp timestamp").write.parquet(src)
    counts = {r.label: r.n for r in jobs.event_name_counts(spark, src, str(tmp_path / "c")).collect()}
    assert counts == {"CLICK": 1, "Unknown": 2, "VIEW": 2}
    sessions = {r.session_id: r.event_name for r in jobs.click_sessions(spark, src, str(tmp_path / "s")).collect()}
    assert sessions == {"s1": "5", "s2": None}


def test_payment_counts_survive_restart(spark, sf_dir, duck, tmp_path):
    def run(src, out):
        return payments.payment_failures(spark, src, out, max_files_per_trigger=1)
    assert_same(_staged_run(spark, sf_dir, run, tmp_path), duck, st.STREAM_PAYMENT_FAILURES_SQL)


def test_payment_counts_need_no_python_call_per_booking(spark, tmp_path, monkeypatch):
    """Spark itself keeps each booking's last message, also one that a later run changes or that comes late."""
    import datetime as dt
    plans, run_stream = [], payments.run_stream

    def watched(writer, checkpoint):
        plans.append(writer._df._jdf.queryExecution().analyzed().toString())
        return run_stream(writer, checkpoint)

    monkeypatch.setattr(payments, "run_stream", watched)

    def send(offset, second, booking, status, amount):
        # Made-up booking messages.
        value = f'{{"booking_id": "{booking}", "payment_method": "Card", "payment_status": "{status}", "total_amount": {amount}}}'
        row = ("transactions", 0, offset, None, value.encode(), dt.datetime(2020, 1, 1, 12, 0, second))
        spark.createDataFrame([row], "topic string, partition int, offset long, key binary, value binary, timestamp timestamp").write.mode(
            "append").parquet(str(tmp_path / "source"))

    def counts():
        return [tuple(r)[1:] for r in payments.payment_failures(spark, str(tmp_path / "source"), str(tmp_path / "out")).collect()]

    send(0, 10, "a", "Failed", 1.5)
    send(1, 10, "b", "Failed", 0.1)
    assert counts() == [("Card", 2, 2, 1.6)]
    send(2, 20, "a", "Success", 1.5)
    send(3, 5, "b", "Success", 0.1)
    assert counts() == [("Card", 2, 1, 0.1)]
    assert counts() == [("Card", 2, 1, 0.1)]
    assert plans and not any("Pandas" in p or "Python" in p for p in plans)
