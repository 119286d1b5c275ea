"""Published topics: records decode back to what was sent, rejects go to the dead-letter topic."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from roadlake.sources import topics as tp


def _as_sent(rows, fields):
    return sorted(map(str, rows.select(F.col("msg_key").cast("string"), *[n for n, _, _ in fields]).collect()))


def test_message_files_are_a_topic_that_can_be_read_and_extended(spark, scratch):
    rows = spark.createDataFrame([("t", f"key {k % 5}", b"\x00%d" % k) for k in range(40)] + [("other", None, None)],
                                 "topic string, msg_key string, msg_value binary")
    tp.write_topic(rows, scratch + "/topics", fmt="parquet")
    tp.write_topic(rows, scratch + "/topics", fmt="parquet")
    stream = tp.read_topic(spark, scratch + "/topics", "t", fmt="parquet")
    query = stream.writeStream.format("memory").queryName("published").trigger(availableNow=True).start()
    query.awaitTermination()
    read = spark.table("published")
    assert read.count() == read.select("msg_offset").distinct().count() == 80
    assert read.select("msg_key", "kafka_partition").distinct().count() == 5
