"""Restartable incremental ingestion with Structured Streaming.

Each feed is read as a file stream of landed Parquet files. Structured Streaming's checkpoint
records which files were processed, so a rerun after a stop picks up only new files, and the
`availableNow` trigger processes what has landed and then stops. Every micro-batch is merged
into the stored table with `foreachBatch`, rewriting only the partitions it touches; the
merge is idempotent, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..plans import ledger as ledger_plan
from ..plans import trade as trade_plan
from ..plans import weather as weather_plan
from ..plans.histories import HISTORIES, read_history_table
from ..sources.history import in_partitions_of, replace_groups, replace_keys, staged, upsert_partitions

# Buckets of the workbook path that partition the streamed ledger.
LEDGER_PATH_BUCKETS = 16


def landing_files(source_path: str) -> str:
    """Path pattern of a feed: a single Parquet file or a folder of them.

    The file source takes a plain path for a folder but lists what a pattern matches, be it a
    file or a folder, so the first letter of the name stands in brackets.
    """
    folder, _, name = source_path.rstrip("/").rpartition("/")
    return f"{folder}/[{name[0]}]{name[1:]}" if name[0].isalnum() else source_path


def run_stream(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    merge_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every landed file not seen before, then stop (an incremental trigger).

    Rows carry the time and path of their file as `landed_at` and `landed_file`.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing_files(source_path))
        .select("*", F.col("_metadata.file_modification_time").alias("landed_at"), F.col("_metadata.file_path").alias("landed_file"))
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- FX --------------------------------------------------------------------------------


def stream_fx_ingest(spark: SparkSession, source_path: str, table: str, checkpoint: str, max_files: int | None = None) -> None:
    """Merge landed FX payloads into the daily history, partitioned by year."""
    schema = spark.read.parquet(source_path).schema

    h = HISTORIES["fx"]

    def merge(batch: DataFrame, _epoch: int) -> None:
        upsert_partitions(h.rows(batch), table, h.key, h.version, h.partition_by)

    run_stream(spark, source_path, schema, merge, checkpoint, max_files)


def read_fx_history(spark: SparkSession, table: str) -> DataFrame:
    return read_history_table(spark, "fx", table)


# --- trade -----------------------------------------------------------------------------


def stream_trade_ingest(
    spark: SparkSession, source_path: str, table: str, status_table: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Merge landed trade responses: a status row per request, and per window the records of
    its latest successful response (a later response replaces the window's records).

    A window whose latest response is empty is stored as one row without a record number, which
    keeps older records out; `read_trade_history` leaves it out."""
    schema = spark.read.parquet(source_path).schema
    h = HISTORIES["trade"]

    def merge(batch: DataFrame, _epoch: int) -> None:
        status = trade_plan.trade_fetch_status(batch)
        upsert_partitions(status, status_table, ["request_id"], ["request_id"], ["direction"])
        replace_groups(h.rows(batch), table, h.group, h.version, h.partition_by)

    run_stream(spark, source_path, schema, merge, checkpoint, max_files)


def read_trade_history(spark: SparkSession, table: str) -> DataFrame:
    return read_history_table(spark, "trade", table)


# --- weather ---------------------------------------------------------------------------


def stream_weather_upsert(
    spark: SparkSession, source_path: str, table: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Upsert hourly observations; a later download of an hour replaces the stored one.

    All lines of one landed file (one station member, one download) arrive in one batch.
    """
    schema = spark.read.parquet(source_path).schema

    h = HISTORIES["weather"]

    def merge(batch: DataFrame, _epoch: int) -> None:
        upsert_partitions(h.rows(batch), table, h.key, h.version, h.partition_by)

    run_stream(spark, source_path, schema, merge, checkpoint, max_files)


def read_weather_history(spark: SparkSession, table: str) -> DataFrame:
    return read_history_table(spark, "weather", table)


def stream_weather_daily(
    spark: SparkSession, source_path: str, hourly_table: str, daily_table: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Keep daily statistics of every measure current while archive files land in any order.

    Each batch is merged into the hourly history. The days that it touches are then computed again from
    all their stored hours and replaced, so a correction never counts beside the value that it corrects.
    A batch repeated after a stop computes the same days again.
    """
    schema = spark.read.parquet(source_path).schema
    h = HISTORIES["weather"]

    def merge(batch: DataFrame, _epoch: int) -> None:
        new = staged(h.rows(batch), "weather-batch")
        upsert_partitions(new, hourly_table, h.key, h.version, h.partition_by)
        day = F.to_date("obs_time")
        touched = new.select("station_code", day.alias("_day"), *h.partition_by).distinct()
        stored = spark.read.parquet(hourly_table).filter(in_partitions_of(touched, h.partition_by)).withColumn("_day", day)
        days = stored.join(touched.select("station_code", "_day"), ["station_code", "_day"], "left_semi")
        measured = weather_plan.daily_measures(days).withColumns({"year": F.year("day"), "month": F.month("day")})
        replace_keys(measured, daily_table, ["station_code", "day"], h.partition_by)

    run_stream(spark, source_path, schema, merge, checkpoint, max_files)


def read_weather_daily(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("year", "month")


# --- ledger workbooks ------------------------------------------------------------------


def latest_landings(cells: DataFrame) -> DataFrame:
    """The cells of each workbook's latest landing: the newest file that holds it, or the last by name among equals."""
    newest = cells.groupBy("path").agg(F.max(F.struct("landed_at", "landed_file")).alias("_landing"))
    chosen = newest.select("path", "_landing.*")
    return cells.join(chosen, ["path", "landed_at", "landed_file"], "left_semi")


def stream_ledger_ingest(
    spark: SparkSession, source_path: str, table: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Turn newly landed workbooks into ledger rows; a workbook landed again replaces its rows.

    A landed file holds whole workbooks. Its modification time is the version of their rows, so the latest
    landing wins whether the landings come in one batch, in several or under a new checkpoint. The ledger is
    partitioned by a hash bucket of the workbook path, so replacing a workbook rewrites one bucket. A workbook
    without ledger rows is stored as one row without a sheet, which `read_ledger_history` leaves out.
    """
    schema = spark.read.parquet(source_path).schema

    def merge(batch: DataFrame, _epoch: int) -> None:
        cells = latest_landings(batch)
        landings = cells.select("path", "landed_at", "landed_file").distinct()
        rows = landings.join(ledger_plan.load_ledger(cells.drop("landed_at", "landed_file")), "path", "left")
        rows = rows.withColumn("path_bucket", F.pmod(F.xxhash64("path"), F.lit(LEDGER_PATH_BUCKETS)).cast("int"))
        replace_groups(rows, table, ["path"], ["landed_at", "landed_file"], ["path_bucket"])

    run_stream(spark, source_path, schema, merge, checkpoint, max_files)


def read_ledger_history(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).filter("sheet IS NOT NULL").select(*ledger_plan.LEDGER_COLUMNS)


# --- windowed rollups ------------------------------------------------------------------


def stream_rollup(
    stream: DataFrame,
    keys: list[str],
    time_col: str,
    measures: list[str],
    width: str = "1 day",
    delay: str = "2 days",
) -> DataFrame:
    """Tumbling-window min, max, mean and median of each measure per key, as a stream.

    The watermark lets Spark drop the state of windows older than `delay` behind the latest
    reading; rows arriving later than that may be dropped. In append mode a window is emitted
    once, when it closes. Windows hold at most the readings of one key and one width, so the
    exact median is bounded.
    """
    ts = F.col(time_col).cast("timestamp")
    stats = []
    for m in measures:
        c = F.col(m)
        stats += [F.min(c).alias(f"{m}_min"), F.max(c).alias(f"{m}_max"), F.avg(c).alias(f"{m}_mean"), F.median(c).alias(f"{m}_median")]
    return (
        stream.withColumn("_event_time", ts)
        .withWatermark("_event_time", delay)
        .groupBy(*keys, F.window("_event_time", width).alias("window"))
        .agg(F.count("*").alias("n_readings"), *stats)
    )
