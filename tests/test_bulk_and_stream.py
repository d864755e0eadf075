"""Bulk-loaded tables with the message stream applied on top."""

from shopflow.plans import bulk_and_stream
from tests.compare import assert_same


def test_messages_replace_lines(spark, sf_dir, duck):
    assert_same(bulk_and_stream.bulk_then_stream_tables(spark, sf_dir), duck, bulk_and_stream.BULK_THEN_STREAM_TABLES_SQL)
