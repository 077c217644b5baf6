"""Batch and streaming session analytics for user activity, built on PySpark."""

import sys

from pyspark import cloudpickle

from dwelltrace.operators.decode import decode_messages
from dwelltrace.operators.mapping import as_events
from dwelltrace.operators.segments import build_segments
from dwelltrace.operators.sessions import summarize_sessions
from dwelltrace.operators.timelines import build_timelines
from dwelltrace.rules import SessionRules
from dwelltrace.session import build_session
from dwelltrace.sources.broker import folder_messages, kafka_messages
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.streaming.tracker import SessionTracker
from dwelltrace.tables.warehouse import Warehouse

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Schedule",
    "SessionRules",
    "SessionTracker",
    "Warehouse",
    "as_events",
    "build_segments",
    "build_session",
    "build_timelines",
    "decode_messages",
    "folder_messages",
    "kafka_messages",
    "summarize_sessions",
]
