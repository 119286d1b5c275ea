"""Framed record topics: reading, unwrapping, decoding and dead letters.

A message value is a magic byte 0x00, a 4-byte big-endian schema id, then the
record. Records here are UTF-8 JSON with the wire field names; they are parsed
to VARIANT so that a missing key, an explicit null and a mistyped value can be
told apart, and every message is either decoded or dead-lettered, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake import catalog
from roadlake.functions.variant import with_parsed
from roadlake.plans.rules import next_key, path_exists, with_keys

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])

# (field, Spark type, required) in wire order.
FLOW_FIELDS = [
    ("ingested_at", "bigint", True), ("location_name", "string", True),
    ("query_lat", "double", True), ("query_lon", "double", True),
    ("segment_lat", "double", False), ("segment_lon", "double", False),
    ("frc", "string", True), ("current_speed_kmh", "int", True), ("free_flow_speed_kmh", "int", True),
    ("current_travel_time", "int", True), ("free_flow_travel_time", "int", True),
    ("confidence", "float", True), ("road_closed", "boolean", True),
    ("congestion_ratio", "float", False),
]

INCIDENT_FIELDS = [
    ("ingested_at", "bigint", True), ("bbox_name", "string", True), ("category", "string", True),
    ("icon_category_id", "int", True), ("magnitude", "int", True),
    ("from_location", "string", False), ("to_location", "string", False),
    ("delay_seconds", "int", True), ("length_meters", "int", True),
    ("road_numbers", "string", False), ("start_time", "string", False), ("end_time", "string", False),
    ("time_validity", "string", False), ("probability_of_occurrence", "string", False),
    ("number_of_reports", "int", False), ("last_report_time", "string", False),
    ("lat", "double", False), ("lon", "double", False),
]

FAILURES = ("null_value", "bad_frame", "wrong_schema", "bad_payload", "bad_field")


def read_topic(spark: SparkSession, source: str, topic: str, max_per_trigger: int | None = 1000,
               fmt: str = "kafka", options: dict | None = None, tolerate_loss: bool = True) -> DataFrame:
    """Stream one topic with the message columns, at most ``max_per_trigger`` per trigger.

    ``fmt='kafka'`` subscribes to ``topic`` at ``source`` (bootstrap servers)
    from the latest offset and renames the Kafka columns; messages that the
    broker dropped before they were read end the stream unless
    ``tolerate_loss``. ``fmt='parquet'`` reads landed message files under ``source``,
    one file per trigger, so writing files of at most ``max_per_trigger``
    messages gives the same intake bound.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source).option("subscribe", topic)
                  .option("startingOffsets", "latest").option("failOnDataLoss", str(not tolerate_loss).lower()))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select("topic", F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("msg_offset"), F.col("key").alias("msg_key"),
                          F.col("value").alias("msg_value"), F.col("timestamp").alias("broker_ts"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", "1")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(source).filter(F.col("topic") == topic)


def write_topic(messages: DataFrame, target: str, fmt: str = "kafka", partitions: int = 3, options: dict | None = None) -> None:
    """Send messages (topic, msg_key, msg_value) to their topics.

    ``fmt='kafka'`` sends them to the brokers at ``target``. Other formats append
    message files to the folder ``target``, which ``read_topic`` reads as a topic:
    messages of one key share a partition, and offsets go on above those already there.
    """
    key, value = F.col("msg_key").cast("binary"), F.col("msg_value").cast("binary")
    if fmt == "kafka":
        writer = messages.select("topic", key.alias("key"), value.alias("value")).write.format("kafka")
        writer.options(**{"kafka.bootstrap.servers": target, **(options or {})}).save()
        return
    spark = messages.sparkSession
    there = spark.read.format(fmt).load(target) if path_exists(spark, target) else None
    rows = with_keys(messages, "msg_offset", next_key(there, "msg_offset"))
    rows.select("topic", F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("kafka_partition"), "msg_offset",
                key.alias("msg_key"), value.alias("msg_value"), F.current_timestamp().alias("broker_ts")
                ).write.mode("append").options(**(options or {})).format(fmt).save(target)


def unwrap_frames(messages: DataFrame) -> DataFrame:
    """Add frame_ok, schema_id (unsigned big-endian bytes 2..5) and payload (bytes 6..)."""
    v = F.col("msg_value")
    ok = F.coalesce(v.isNotNull() & (F.length(v) >= catalog.FRAME_HEADER_BYTES)
                    & (F.hex(F.substring(v, 1, 1)) == F.lit(f"{catalog.FRAME_MAGIC:02X}")), F.lit(False))
    return messages.withColumns({
        "frame_ok": ok,
        "schema_id": F.when(ok, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")),
        "payload": F.when(ok, F.expr("substring(msg_value, 6)")),
    })


def _is_int(schema: Column) -> Column:
    return schema == F.lit("BIGINT")


def _is_number(schema: Column) -> Column:
    return (schema == F.lit("BIGINT")) | (schema == F.lit("DOUBLE")) | schema.startswith("DECIMAL")


_TYPE_CHECKS = {
    "bigint": _is_int, "int": _is_int,
    "double": _is_number, "float": _is_number,
    "string": lambda s: s == F.lit("STRING"),
    "boolean": lambda s: s == F.lit("BOOLEAN"),
}


def _field_checks(doc: Column, fields: list[tuple[str, str, bool]]) -> tuple[Column, dict[str, Column]]:
    """(all fields fit, typed values) for one parsed document."""
    fits = F.lit(True)
    values = {}
    for name, typ, required in fields:
        raw = F.variant_get(doc, f"$.{name}", "variant")
        schema = F.schema_of_variant(raw)
        explicit_null = F.coalesce(F.is_variant_null(raw), F.lit(False))
        value = F.try_variant_get(doc, f"$.{name}", typ)
        typed = _TYPE_CHECKS[typ](schema) & value.isNotNull()
        if required:
            ok = raw.isNotNull() & ~explicit_null & typed
        else:
            ok = raw.isNull() | explicit_null | typed
        fits = fits & F.coalesce(ok, F.lit(False))
        values[name] = F.when(~explicit_null, value).cast(typ)
    return fits, values


def classify(messages: DataFrame, fields: list[tuple[str, str, bool]], schema_id: int) -> DataFrame:
    """Unwrap and decode; add ``failure`` (null when decoded) and the typed fields."""
    df = unwrap_frames(messages)
    text = F.col("payload").cast("string")
    df = with_parsed(df.withColumn("_valid_utf8", F.is_valid_utf8(text)), text)
    is_object = F.coalesce(F.schema_of_variant(F.col("_doc")).startswith("OBJECT"), F.lit(False))
    fits, values = _field_checks(F.col("_doc"), fields)
    failure = (F.when(F.col("msg_value").isNull(), "null_value")
               .when(~F.col("frame_ok"), "bad_frame")
               .when(F.col("schema_id") != F.lit(schema_id), "wrong_schema")
               .when(~F.coalesce(F.col("_valid_utf8"), F.lit(False)) | ~is_object, "bad_payload")
               .when(~fits, "bad_field"))
    return df.withColumn("failure", failure).withColumns(values).drop("_valid_utf8", "_doc")


def decoded(classified: DataFrame, fields: list[tuple[str, str, bool]]) -> DataFrame:
    names = [n for n, _, _ in fields]
    return (classified.filter(F.col("failure").isNull())
            .select("topic", "kafka_partition", "msg_offset", *names, "broker_ts"))


def dead_letters(classified: DataFrame) -> DataFrame:
    """Rejected messages with their key as text, reason, original record and failure time."""
    rec = F.make_valid_utf8(F.col("payload").cast("string"))
    return (classified.filter(F.col("failure").isNotNull())
            .select("topic", "kafka_partition", "msg_offset",
                    F.make_valid_utf8(F.col("msg_key").cast("string")).alias("msg_key"),
                    rec.alias("record"), F.col("failure").alias("reason"),
                    F.current_timestamp().alias("failed_at"), "broker_ts"))


def dead_letter_value(letters: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dead-letter topic rows: the original key and JSON {failed_at, reason, record}, and the columns to keep."""
    return letters.select(
        *keep,
        F.col("msg_key").alias("key"),
        F.to_json(F.struct(F.date_format("failed_at", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").alias("failed_at"),
                           "reason", "record"), {"ignoreNullFields": "false"}).alias("value"))


def decode_flow(messages: DataFrame) -> DataFrame:
    return classify(messages.filter(F.col("topic") == catalog.FLOW_TOPIC), FLOW_FIELDS,
                    catalog.FLOW_SCHEMA_ID)


def decode_incidents(messages: DataFrame) -> DataFrame:
    return classify(messages.filter(F.col("topic") == catalog.INCIDENT_TOPIC), INCIDENT_FIELDS,
                    catalog.INCIDENT_SCHEMA_ID)


def frame(records: DataFrame, fields: list[tuple[str, str, bool]], schema_id: int) -> Column:
    """Framed value of a record: magic byte, schema id, then the JSON record."""
    header = F.unhex(F.lit(f"{catalog.FRAME_MAGIC:02X}{schema_id:08X}"))
    body = F.to_json(F.struct(*[F.col(n) for n, _, _ in fields]), {"ignoreNullFields": "false"})
    return F.concat(header, F.encode(body, "UTF-8"))
