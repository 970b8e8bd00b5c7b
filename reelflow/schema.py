"""Schemas of the record, the index document and the topic message."""

from pyspark.sql import types as T

#: The six fields of a film record, in their published order.
RECORD_FIELDS = ("title", "image", "year", "rating", "vote_count", "plot")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("image", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("plot", T.StringType()),
    ]
)

#: A record as delivered to a search index: the six fields plus ``decade``.
DOCUMENT_FIELDS = RECORD_FIELDS + ("decade",)

DOCUMENT_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields + [T.StructField("decade", T.IntegerType())]
)

#: Coordinates that identify one topic message.
MESSAGE_COORDINATES = ("topic", "msg_partition", "msg_offset")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

INDEX_DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("indexed_at", T.TimestampType()),
    ]
    + DOCUMENT_SCHEMA.fields
)

METRIC_SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("sample_time", T.TimestampType()),
        T.StructField("instance", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("metric_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

#: Index names used by the two delivery paths.
STREAM_INDEX = "films_stream"
BATCH_INDEX = "films_batch"
#: The index that holds each film once.
FILM_INDEX = "films"
