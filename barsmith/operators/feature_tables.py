"""Offline and online bar tables.

The offline table holds one row per ``(product_id, start_time)``: among the published messages
with that key the one with the highest ``seq`` wins whole. It is stored as Parquet partitioned by
product and UTC date of ``start_time`` and keeps the winning ``seq`` in a hidden column, so an
upsert of any batch, in any order and any number of times, converges to the same table. Only the
partitions a batch touches are rewritten.

The online table holds one row per product with its latest ``n`` stored bars, oldest first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.session import write_parallelism
from barsmith.sources.tables import BAR_MEASURES, STORED_BAR_COLUMNS, read_written

SEQ_COLUMN = "_seq"
LATEST_N = 14

_STORED_COLUMNS = (
    "bar_seq BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, "
    + BAR_MEASURES
    + ", start_timestamp_unix BIGINT, end_timestamp_unix BIGINT, _seq BIGINT"
)
# Physical schemas of both tables; product_id and date are the partition folders.
STORED_SCHEMA = _STORED_COLUMNS + ", product_id STRING, date DATE"
ONLINE_SCHEMA = f"bars ARRAY<STRUCT<{_STORED_COLUMNS}>>, product_id STRING"


def bar_epoch_columns(bar_messages: DataFrame) -> DataFrame:
    """``seq`` with epoch milliseconds (rounded down) of ``start_time`` and ``end_time``."""
    return bar_messages.select(
        "seq",
        F.unix_millis("start_time").alias("start_timestamp_unix"),
        F.unix_millis("end_time").alias("end_timestamp_unix"),
    ).dropDuplicates(["seq"])


def newest_per_key(bar_messages: DataFrame) -> DataFrame:
    """One row per ``(product_id, start_time)``: the message with the highest ``seq``.

    Copies of one ``seq`` are identical, so they need no separate deduplication. ``max_by`` is a
    grouped aggregate with map-side partial aggregation, so a re-published key costs nothing
    beyond its partial row in the shuffle.
    """
    value_cols = [c for c in STORED_BAR_COLUMNS if c not in ("product_id", "start_time")]
    rows = bar_messages.withColumns(
        {
            "start_timestamp_unix": F.unix_millis("start_time"),
            "end_timestamp_unix": F.unix_millis("end_time"),
        }
    )
    newest = rows.groupBy("product_id", "start_time").agg(
        F.max_by(F.struct(*value_cols, F.col("seq").alias(SEQ_COLUMN)), F.col("seq")).alias("_row"),
    )
    return newest.select("product_id", "start_time", "_row.*").select(
        *STORED_BAR_COLUMNS, SEQ_COLUMN
    )


def upsert_bars(bar_messages: DataFrame) -> DataFrame:
    """The offline table's rows for a set of bar messages (without the hidden ``seq``)."""
    return newest_per_key(bar_messages).select(*STORED_BAR_COLUMNS)


def _date(col: str = "start_time") -> Column:
    return F.to_date(F.col(col))


def only_touched(stored: DataFrame, touched: DataFrame) -> DataFrame:
    """The stored rows that lie in the folders of a batch's products and dates.

    The products and dates are few beside the bars, and as values in the filter they let Spark skip all other folders.
    """
    products, dates = touched.agg(F.collect_set("product_id"), F.collect_set("date")).first()
    return stored.filter(F.col("product_id").isin(products) & F.col("date").isin(dates))


def upsert_into_table(spark: SparkSession, bar_messages: DataFrame, table: str) -> None:
    """Merge ``bar_messages`` into the partitioned offline table at ``table``.

    The merged rows of the touched ``(product_id, date)`` partitions are first written to a
    staging folder next to the table, then those partitions alone are replaced (dynamic partition
    overwrite). Replacement is not atomic for concurrent readers of the same partitions.
    """
    batch = newest_per_key(bar_messages).withColumn("date", _date())
    existing = _read_stored(spark, table)
    if existing is None:
        # A new table: nothing to merge with, so the batch is written directly.
        batch.repartition(write_parallelism(spark), "product_id", "date").write.mode("errorifexists").partitionBy(
            "product_id", "date"
        ).parquet(table)
        return
    touched = batch.select("product_id", "date").distinct()
    current = only_touched(existing, touched).join(touched, ["product_id", "date"], "left_semi")
    merged = newest_per_key_stored(current.unionByName(batch))
    staging = f"{table.rstrip('/')}_staging/{uuid.uuid4().hex}"
    merged.repartition(write_parallelism(spark), "product_id", "date").write.mode("errorifexists").partitionBy(
        "product_id", "date"
    ).parquet(staging)
    staged = spark.read.schema(STORED_SCHEMA).parquet(staging)
    (
        staged.select(*STORED_BAR_COLUMNS, SEQ_COLUMN, "date")
        .repartition(write_parallelism(spark), "product_id", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("product_id", "date")
        .parquet(table)
    )


def newest_per_key_stored(rows: DataFrame) -> DataFrame:
    """Newest row per key among stored rows (which carry the hidden ``seq``)."""
    value_cols = [c for c in rows.columns if c not in ("product_id", "start_time")]
    newest = rows.groupBy("product_id", "start_time").agg(
        F.max_by(F.struct(*value_cols), F.col(SEQ_COLUMN)).alias("_row")
    )
    return newest.select("product_id", "start_time", "_row.*")


def _read_stored(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(table)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_offline_table(spark: SparkSession, table: str) -> DataFrame:
    """The offline table's rows, stored-bar columns only."""
    return read_written(spark, table, STORED_SCHEMA).select(*STORED_BAR_COLUMNS)


def latest_bars(offline: DataFrame, n: int = LATEST_N) -> DataFrame:
    """Each product's ``n`` most recent rows by ``(end_time, bar_seq)``, ``position`` 0 oldest.

    ``row_number() <= n`` over a per-product window is planned as a group limit, which keeps at
    most ``n`` rows per product on each partition before the shuffle.
    """
    newest_first = Window.partitionBy("product_id").orderBy(F.desc("end_time"), F.desc("bar_seq"))
    top = offline.withColumn("_rn", F.row_number().over(newest_first)).filter(F.col("_rn") <= n)
    kept = Window.partitionBy("product_id")
    top = top.withColumn("position", (F.count("*").over(kept) - F.col("_rn")).cast("int"))
    cols = [c for c in STORED_BAR_COLUMNS if c != "product_id"]
    if SEQ_COLUMN in offline.columns:
        cols.append(SEQ_COLUMN)
    return top.select("product_id", "position", *cols)


def online_table(offline: DataFrame, n: int = LATEST_N) -> DataFrame:
    """One row per product: ``bars`` = its latest ``n`` stored bars as an array, oldest first.

    When the rows carry the hidden message ``seq`` it is kept in each element, so that later
    batches can be merged into the lists without rereading the offline table.
    """
    rows = latest_bars(offline, n)
    cols = [c for c in STORED_BAR_COLUMNS if c != "product_id"]
    if SEQ_COLUMN in rows.columns:
        cols.append(SEQ_COLUMN)
    return rows.groupBy("product_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", *cols))),
            lambda s: s.dropFields("position"),
        ).alias("bars")
    )


def read_latest_bars(online: DataFrame) -> DataFrame:
    """Expand the online table into one typed row per listed bar, ``position`` 0 the oldest."""
    cols = [c for c in STORED_BAR_COLUMNS if c != "product_id"]
    return online.select("product_id", F.posexplode("bars").alias("position", "_bar")).select(
        "product_id", F.col("position").cast("int").alias("position"), *[F.col(f"_bar.{c}").alias(c) for c in cols]
    )


def listed_rows(online: DataFrame) -> DataFrame:
    """The online lists as stored rows, with the hidden ``seq`` of each element."""
    cols = [c for c in STORED_BAR_COLUMNS if c != "product_id"] + [SEQ_COLUMN]
    return online.select("product_id", F.explode("bars").alias("_bar")).select(
        "product_id", *[F.col(f"_bar.{c}").alias(c) for c in cols]
    )


def merge_into_lists(
    online: DataFrame, batch: DataFrame, offline: DataFrame, n: int = LATEST_N
) -> DataFrame:
    """New online lists of the products in ``batch`` (stored rows with the hidden ``seq``).

    Rows outside a product's list rank below all of its listed rows, so the new latest ``n``
    are among the listed rows and the batch's rows, with newer messages replacing older ones of
    the same key. The exception is a correction that moves a listed bar to an earlier
    ``(end_time, bar_seq)``: a bar below the list may then re-enter it, so those products alone
    are rebuilt from the offline table. Every other product costs only its list and its batch.
    """
    key = ["product_id", "start_time"]
    touched = batch.select("product_id").distinct()
    listed = listed_rows(online).join(touched, "product_id", "left_semi")
    moved = (
        listed.alias("l")
        .join(batch.alias("b"), key)
        .filter(
            (F.col(f"b.{SEQ_COLUMN}") > F.col(f"l.{SEQ_COLUMN}"))
            & (
                (F.col("b.end_time") < F.col("l.end_time"))
                | ((F.col("b.end_time") == F.col("l.end_time")) & (F.col("b.bar_seq") < F.col("l.bar_seq")))
            )
        )
        .select("product_id")
        .distinct()
    )
    rebuilt = offline.join(moved, "product_id", "left_semi")
    merged = newest_per_key_stored(
        listed.join(moved, "product_id", "left_anti").unionByName(
            batch.join(moved, "product_id", "left_anti")
        )
    ).unionByName(rebuilt.select(*listed.columns))
    return online_table(merged, n)


def read_training_bars(
    offline: DataFrame, products: list[str], as_of: str, days: int
) -> DataFrame:
    """Rows of ``products`` whose ``end_time`` is in ``[as_of - days, as_of]``, sorted by end."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(days))
    return offline.filter(
        F.col("product_id").isin(*products) & F.col("end_time").between(start, end)
    ).orderBy("end_time", "bar_seq")


def read_bar_range(offline: DataFrame, product: str, start: str, end: str) -> DataFrame:
    """One product's rows with ``start_time`` in ``(start, end]``."""
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    return offline.filter(
        (F.col("product_id") == F.lit(product)) & (F.col("start_time") > lo) & (F.col("start_time") <= hi)
    )


def candle_geometry(bars: DataFrame) -> DataFrame:
    """Middle time (truncated to microseconds), width in ms and direction of each bar."""
    d = F.unix_micros("end_time") - F.unix_micros("start_time")
    return bars.withColumns(
        {
            "middle_time": F.timestamp_micros(F.unix_micros("start_time") + F.expr("(unix_micros(end_time) - unix_micros(start_time)) div 2")),
            "width_ms": d / F.lit(1000.0),
            "direction": F.when(F.col("close") > F.col("open"), F.lit("up")).when(
                F.col("close") < F.col("open"), F.lit("down")
            ),
        }
    )
