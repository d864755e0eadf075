import pytest

from shopflow.plans import streams as st
from tests.compare import assert_same

CASES = [
    (st.topic_stream_source, st.TOPIC_STREAM_SOURCE_SQL),
    (st.stream_fan_out_by_topic, st.STREAM_FAN_OUT_BY_TOPIC_SQL),
    (st.stream_to_keyed_tables, st.STREAM_TO_KEYED_TABLES_SQL),
    (st.stream_click_sessions_keyed, st.STREAM_CLICK_SESSIONS_KEYED_SQL),
    (st.stream_event_name_counts, st.STREAM_EVENT_NAME_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)
