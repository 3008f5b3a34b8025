"""Explicit schemas of the input tables and of the records the jobs exchange.

Inputs are always read with these schemas, never inferred.
"""

from pyspark.sql import types as T

# A message of the products topic as a stream source delivers it.
TOPIC_ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

WATCHLIST = T.StructType([T.StructField("product_id", T.StringType())])

APPLICATION_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

SOCKET_SESSION = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("remote_addr", T.StringType()),
])

SOCKET_MESSAGE = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

# A connect or disconnect, as it happens; event is "open" or "close".
SOCKET_CONNECTION = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("happened_at", T.TimestampType()),
])

# A product message after decoding; value is kept only for rejects.
DECODED_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

PRODUCT_COUNT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("count", T.LongType()),
])

COUNT_CHANGELOG = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("count", T.LongType()),
])

# Table name -> schema, for the readers in ``tallyframe.sources.tables``.
TABLES = {
    "product_messages": TOPIC_ENVELOPE,
    "watchlist": WATCHLIST,
    "applications": APPLICATION_RECORD,
    "record_commands": REQUEST_LOG,
    "socket_sessions": SOCKET_SESSION,
    "socket_messages": SOCKET_MESSAGE,
    "socket_connections": SOCKET_CONNECTION,
}
