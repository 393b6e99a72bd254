"""Keyed JSON trade records: the message-bus form of trades.

A record is ``key`` = canonical product and ``value`` = a JSON object with ``product_id, side,
price, volume, timestamp, exchange``; timestamps are ISO-8601 UTC with six fractional digits.
Records are written to a folder (or any sink format, such as a Kafka topic) and read back as a
stream that starts from the earliest record on a new checkpoint and resumes on an existing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = "seq BIGINT, key STRING, value STRING"
VALUE_SCHEMA = (
    "product_id STRING, side STRING, price DOUBLE, volume DOUBLE, timestamp STRING, exchange STRING"
)
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def to_keyed_json(trades: DataFrame) -> DataFrame:
    """``seq, key, value`` for trades with canonical products (session time zone UTC)."""
    value = F.to_json(
        F.struct(
            "product_id",
            "side",
            "price",
            "volume",
            F.date_format("trade_ts", ISO_MICROS).alias("timestamp"),
            "exchange",
        )
    )
    return trades.select("seq", F.col("product_id").alias("key"), value.alias("value"))


def write_records(records: DataFrame, path: str) -> None:
    """Append records to a folder sink, one folder per key (the product)."""
    records.withColumn("_key", F.col("key")).write.mode("append").partitionBy("_key").parquet(path)


def from_keyed_json(records: DataFrame) -> DataFrame:
    """Typed trades from records; the key is not output."""
    v = F.from_json("value", VALUE_SCHEMA)
    return records.select("seq", v.alias("v")).select(
        "seq",
        F.col("v.product_id").alias("product_id"),
        F.col("v.side").alias("side"),
        F.col("v.price").alias("price"),
        F.col("v.volume").alias("volume"),
        F.col("v.timestamp").try_cast("timestamp").alias("trade_ts"),
        F.col("v.exchange").alias("exchange"),
    )


def read_records_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The record folder as a stream with a declared schema."""
    reader = spark.readStream.schema(RECORD_SCHEMA + ", _key STRING")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).drop("_key")


def replay_records(
    spark: SparkSession, path: str, output: str, checkpoint: str
) -> DataFrame:
    """Decode every record not yet read under ``checkpoint`` into the ``output`` table.

    A new checkpoint replays from the earliest record; an existing one resumes where it
    stopped. The file sink commits each micro-batch once, so a restart neither loses nor
    repeats rows. Returns the output table.
    """
    query = (
        from_keyed_json(read_records_stream(spark, path))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()
    return spark.read.schema(
        "seq BIGINT, product_id STRING, side STRING, price DOUBLE, volume DOUBLE, "
        "trade_ts TIMESTAMP, exchange STRING"
    ).parquet(output)
