"""Publish records to the record topic, one keyless JSON message each.

Every field is written, null fields as JSON null, so that parsing a message
gives back the record exactly.  ``format="kafka"`` uses Spark's Kafka sink
(``kafka.bootstrap.servers`` and ``topic`` go in ``options``); the write
returns only after every task has flushed its producer.  ``format="text"``
writes the messages as lines to a folder, which local runs use in place of a
broker.  Only the text form is exercised here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelflow.functions.records import document_json
from reelflow.schema import RECORD_FIELDS


def encode_messages(records: DataFrame) -> DataFrame:
    """One row per record: ``value``, the record as a JSON object text.

    Spark's JSON writer quotes a NaN or infinite double ("NaN"); a message's
    rating must stay a number, so the rating token is written bare.  Quotes
    inside string values are always escaped, so the pattern can only match
    the rating key itself.
    """
    text = document_json(records, RECORD_FIELDS, keep_nulls=True)
    bare = F.regexp_replace(text, r',"rating":"(NaN|Infinity|-Infinity)",', r',"rating":$1,')
    return records.select(bare.alias("value"))


def publish(records: DataFrame, path_or_topic: str, format: str = "text", options: dict | None = None) -> DataFrame:
    """Append every record to the topic; return the published messages."""
    messages = encode_messages(records)
    if format == "kafka":
        messages.write.format("kafka").options(**{"topic": path_or_topic, **(options or {})}).save()
    else:
        messages.write.mode("append").format(format).options(**(options or {})).save(path_or_topic)
    return messages
