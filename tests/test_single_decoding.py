"""Tests that the tracking job decodes each message once, though its tables and register both use it."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dwelltrace.streaming import queries, tracker
from tests.support import Message, arrow_table, as_message, script


@pytest.mark.parametrize(
    "query", [queries.stream_segments_table, queries.stream_session_tracker]
)
def test_each_message_is_decoded_once(spark, tmp_path, monkeypatch, query):
    original_decode = tracker.decode_messages
    decode_count = spark.sparkContext.accumulator(0)

    @F.udf("string", useArrow=False)
    def counting_udf(session_id):
        decode_count.add(1)
        return session_id

    def decode_spy(*args):
        session_id = F.explode(F.array(counting_udf("session_id")))
        return original_decode(*args).withColumn("session_id", session_id)

    monkeypatch.setattr(tracker, "decode_messages", decode_spy)
    messages = arrow_table(
        map(as_message, script("view@0 click@5 end@9")), Message._fields
    )
    pq.write_table(messages, tmp_path / "activity_messages.parquet")
    assert query(spark, str(tmp_path)).count() == decode_count.value == 3
