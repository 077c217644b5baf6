"""Table schemas as DDL strings. Columns ending in `_ms` are epoch milliseconds."""

MESSAGE = (
    "seq BIGINT, topic STRING, shard_no INT, offset_no BIGINT, received_ms BIGINT, "
    "msg_key STRING, msg_value STRING"
)
EVENT = (
    "seq BIGINT, session_id STRING, user_id STRING, activity_type STRING, ts_ms BIGINT, "
    "received_ms BIGINT, batch_id BIGINT"
)
SESSION = (
    "session_id STRING, user_id STRING, start_ms BIGINT, end_ms BIGINT, status STRING"
)
SEGMENT = (
    "session_id STRING, segment_no BIGINT, user_id STRING, activity_type STRING, "
    "start_ms BIGINT, end_ms BIGINT"
)
TIMELINE = (
    f"{SESSION}, segments ARRAY<STRUCT<session_id: STRING, user_id: STRING, segment_no: BIGINT, "
    "activity_type: STRING, start_ms: BIGINT, end_ms: BIGINT>>"
)
SESSION_LABEL = "session_id STRING, is_bot BOOLEAN"

SESSION_COLUMNS = ("session_id", "user_id", "start_ms", "end_ms", "status")
SEGMENT_COLUMNS = (
    "session_id",
    "segment_no",
    "user_id",
    "activity_type",
    "start_ms",
    "end_ms",
)

# Starting `seq` for synthetic rows that replace events which are no longer retained.
MIN_SEQ_SENTINEL = -(2**62)
