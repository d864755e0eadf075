import json

import pytest
from pyspark.sql import functions as F

from shopflow.entities import CUSTOMER
from shopflow.plans import messages as m
from tests.compare import assert_same

CASES = [
    (m.distinct_topics, m.DISTINCT_TOPICS_SQL),
    (m.product_messages, m.PRODUCT_MESSAGES_SQL),
    (m.conform_customer_messages, m.CONFORM_CUSTOMER_MESSAGES_SQL),
    (m.decode_transactions, m.DECODE_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_message_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


def test_decode_all_topics_flags_and_records(spark, sf_dir, duck):
    got = m.decode_all_topics(spark, sf_dir).collect()
    known = set(m.KNOWN_TOPICS)
    expected = dict(((r[0], r[1], r[2]), r[3]) for r in duck.sql(
        "SELECT topic, partition, \"offset\", CASE WHEN json_valid(decode(value)) "
        "THEN json_type(decode(value)) = 'OBJECT' ELSE FALSE END "
        "FROM topic_messages").fetchall())
    assert len(got) == len(expected)
    for r in got:
        want_ok = r.topic in known and expected[(r.topic, r.partition, r.offset)]
        assert r.ok == want_ok
        if r.ok:
            rec = json.loads(r.record)
            assert r.topic in known and len(rec) > 0
        else:
            assert r.record is None


def test_encode_customers_round_trips(spark, sf_dir):
    msgs = m.encode_customers(spark, sf_dir)
    feed = spark.read.parquet(f"{sf_dir}/customer_feed.parquet").select(*CUSTOMER.names)
    decoded = msgs.select(F.from_json(F.col("value").cast("string"), CUSTOMER.feed_schema()).alias("r")).select("r.*")
    assert msgs.filter(F.col("topic") != "customer").count() == 0
    assert decoded.exceptAll(feed).count() == 0 and feed.exceptAll(decoded).count() == 0


def test_sample_clicks_draws_exactly_n_rows_of_the_feed(spark, sf_dir):
    s = m.sample_clicks(spark, sf_dir, n=500, seed=3)
    rows = s.collect()
    assert len(rows) == 500 and sorted(r.draw for r in rows) == list(range(500))
    feed = spark.read.parquet(f"{sf_dir}/click_feed.parquet")
    assert s.drop("draw").subtract(feed).count() == 0
    again = m.sample_clicks(spark, sf_dir, n=500, seed=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_published_envelopes_stream_back(spark, sf_dir, tmp_path):
    from shopflow.streaming import jobs
    from shopflow.streaming.sources import publish_messages
    msgs = m.sampled_messages(spark, sf_dir, draws={"customer": 50, "product": 40, "transactions": 30,
                                                    "click_stream": 60})
    path = str(tmp_path / "envelopes")
    sent = {r.topic: r.sent for r in publish_messages(msgs, path=path).collect()}
    assert sum(sent.values()) <= 180 and sent["customer"] <= 50
    publish_messages(msgs.limit(5), path=path)
    back = jobs.capture_stream(spark, path, str(tmp_path / "captured"))
    rows = back.collect()
    assert len(rows) == sum(sent.values()) + 5
    assert len({(r.topic, r.partition, r.offset) for r in rows}) == len(rows)
    decoded = jobs.ingest_landing(spark, path, str(tmp_path / "landing"))
    assert decoded.count() == len(rows)
