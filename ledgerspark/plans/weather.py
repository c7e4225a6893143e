"""Weather station archives: yearly files of hourly readings to typed, de-duplicated history.

Each landed file (one station member of a yearly archive, one download) is a set of numbered
Latin-1 lines: eight `KEY:;value` metadata lines, a header line, then `;`-separated hourly
rows. Metadata is a conditional aggregate over the first eight lines of each file, joined
back to that file's rows; the latest download of each (station, hour) wins through a hash
aggregate, so neither a station nor a year is gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import combine_date_hour, parse_date, parse_decimal_comma
from ..operators import day_sequence, latest_per_key
from .limits import iqr_limits, measured_values, outliers

FILE_KEYS = ["member", "fetched_at"]

# Metadata keys of the first eight lines and the columns they fill.
META_KEYS = {
    "REGIAO": "region",
    "UF": "state",
    "ESTACAO": "station_name",
    "CODIGO (WMO)": "station_code",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "ALTITUDE": "altitude",
    "DATA DE FUNDACAO": "founded",
}

# The 17 hourly measures, in file column order after date and hour.
MEASURES = [
    "precip_mm",
    "pressure_mb",
    "pressure_max_mb",
    "pressure_min_mb",
    "radiation_kjm2",
    "temp_c",
    "dew_point_c",
    "temp_max_c",
    "temp_min_c",
    "dew_max_c",
    "dew_min_c",
    "humidity_max_pct",
    "humidity_min_pct",
    "humidity_pct",
    "wind_dir_deg",
    "wind_gust_ms",
    "wind_speed_ms",
]

STATION_COLUMNS = ["region", "state", "station_name", "latitude", "longitude", "altitude", "founded"]
HOURLY_COLUMNS = ["station_code", "obs_time", *STATION_COLUMNS, *MEASURES, "fetched_at"]

# Daily means that enrich the ledger.
LEDGER_WEATHER_MEASURES = ["humidity_pct", "precip_mm", "pressure_mb", "wind_speed_ms", "temp_c", "radiation_kjm2"]


def file_metadata(lines: DataFrame) -> DataFrame:
    """One row per landed file with its station metadata; an unexpected key leaves null."""
    head = lines.filter(F.col("line_no").between(1, 8)).select(
        *FILE_KEYS,
        F.substring_index("line", ":;", 1).alias("_key"),
        F.regexp_extract("line", r"^[^;]*:;(.*)$", 1).alias("_value"),
    )
    raw = head.groupBy(*FILE_KEYS).agg(
        *[F.max(F.when(F.col("_key") == k, F.col("_value"))).alias(c) for k, c in META_KEYS.items()]
    )
    return raw.select(
        *FILE_KEYS,
        "region",
        "state",
        "station_name",
        "station_code",
        parse_decimal_comma("latitude").alias("latitude"),
        parse_decimal_comma("longitude").alias("longitude"),
        parse_decimal_comma("altitude").alias("altitude"),
        parse_date("founded", ("yyyy-MM-dd", "yy/MM/dd")).alias("founded"),
    )


def parse_hourly_rows(lines: DataFrame) -> DataFrame:
    """Every reading line (line 10 on) as a typed row; the trailing empty field is ignored."""
    parts = F.split(F.col("line"), ";")
    day = parse_date(F.get(parts, 0), ("yyyy-MM-dd", "yyyy/MM/dd"))
    return lines.filter(F.col("line_no") >= 10).select(
        *FILE_KEYS,
        combine_date_hour(day, F.get(parts, 1)).alias("obs_time"),
        *[parse_decimal_comma(F.get(parts, 2 + i)).alias(m) for i, m in enumerate(MEASURES)],
    )


def load_weather_hourly(lines: DataFrame) -> DataFrame:
    """Hourly observations per (station, hour), the whole row of the latest download winning."""
    rows = parse_hourly_rows(lines).join(file_metadata(lines), FILE_KEYS, "inner")
    rows = rows.filter(F.col("obs_time").isNotNull()).select(*HOURLY_COLUMNS)
    return latest_per_key(rows, ["station_code", "obs_time"], ["fetched_at"])


def incomplete_weather_years(hourly: DataFrame, as_of: dt.date) -> DataFrame:
    """(station, year) pairs to reload: the as-of year, and any year without a December reading."""
    years = hourly.groupBy("station_code", F.year("obs_time").alias("year")).agg(
        F.max(F.month("obs_time")).alias("_last_month")
    )
    return years.filter((F.col("year") == as_of.year) | (F.col("_last_month") < 12)).select(
        "station_code", F.col("year").cast("int").alias("year")
    )


def weather_station_catalog(hourly: DataFrame) -> DataFrame:
    """Each station once: metadata of its latest download, observed range, hours and years."""
    latest = F.max(F.struct("fetched_at", "obs_time", *STATION_COLUMNS))
    agg = hourly.groupBy("station_code").agg(
        latest.alias("_m"),
        F.min("obs_time").alias("first_obs"),
        F.max("obs_time").alias("last_obs"),
        F.count("*").alias("n_hours"),
        F.array_sort(F.collect_set(F.year("obs_time"))).alias("years"),
    )
    return agg.select(
        "station_code",
        *[F.col(f"_m.{c}").alias(c) for c in STATION_COLUMNS],
        "first_obs",
        "last_obs",
        "n_hours",
        "years",
    )


def weather_missing_hours(hourly: DataFrame) -> DataFrame:
    """Per station and day between its first and last reading: rows, missing and empty hours."""
    all_empty = F.lit(True)
    for m in MEASURES:
        all_empty = all_empty & F.col(m).isNull()
    daily = hourly.groupBy("station_code", F.to_date("obs_time").alias("day")).agg(
        F.count("*").alias("n_rows"), F.count_if(all_empty).alias("empty_hours")
    )
    span = daily.groupBy("station_code").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = span.select("station_code", F.explode(day_sequence(F.col("_first"), F.col("_last"))).alias("day"))
    return days.join(daily, ["station_code", "day"], "left").select(
        "station_code",
        "day",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        (F.lit(24) - F.coalesce("n_rows", F.lit(0))).cast("bigint").alias("missing_hours"),
        F.coalesce("empty_hours", F.lit(0)).cast("bigint").alias("empty_hours"),
    )


def weather_rollup(hourly: DataFrame, hours: int | None = None, measures=MEASURES) -> DataFrame:
    """Per station and day (or per `hours`-wide bucket): min, max, mean, median of each measure.

    Buckets are half-open and numbered from 0 within the day. Groups hold at most 24 readings,
    so Spark's exact median is safe here.
    """
    keys = ["station_code", F.to_date("obs_time").alias("day")]
    if hours:
        keys.append(F.floor(F.hour("obs_time") / hours).cast("int").alias("bucket"))
    stats = []
    for m in measures:
        c = F.col(m)
        stats += [
            F.min(c).alias(f"{m}_min"),
            F.max(c).alias(f"{m}_max"),
            F.avg(c).alias(f"{m}_mean"),
            F.median(c).alias(f"{m}_median"),
        ]
    return hourly.groupBy(*keys).agg(
        F.min("obs_time").alias("first_obs"), F.max("obs_time").alias("last_obs"), F.count("*").alias("n_hours"), *stats
    )


def daily_measures(hourly: DataFrame) -> DataFrame:
    """Per station, day and measure: number, minimum, maximum, mean and median of the values.

    One row per measure, also for one without values that day. A day has at most 24 hourly rows, so
    the exact median is safe; all measures of a day are aggregated together before they become rows.
    """
    stats = {"n_values": F.count, "value_min": F.min, "value_max": F.max, "value_mean": F.avg, "value_median": F.median}
    daily = hourly.groupBy("station_code", F.to_date("obs_time").alias("day")).agg(
        *[F.struct(F.lit(m).alias("measure"), *[f(m).alias(c) for c, f in stats.items()]).alias(m) for m in MEASURES]
    )
    return daily.select("station_code", "day", F.inline(F.array(*MEASURES)))


def outlier_readings(hourly: DataFrame, measures=MEASURES) -> DataFrame:
    """Readings beyond the interquartile fences of their station, calendar month and measure.

    A reading within 1e-9 of a fence lies on it. Fences are rounded to 6 decimals.
    """
    months = hourly.withColumn("month", F.trunc("obs_time", "month"))
    values = measured_values(months, measures, "month", by=["station_code"], keep=["obs_time"])
    limits = iqr_limits(values, ["m"], ["station_code"])
    found = outliers(values, limits, ["m"], ["station_code"], tolerance=1e-9)
    fences = [F.round(c, 6).alias(c) for c in ("lower_fence", "upper_fence")]
    return found.select("station_code", "obs_time", "measure", "value", *fences, "side")


def daily_means(hourly: DataFrame, station_code: str, measures=LEDGER_WEATHER_MEASURES) -> DataFrame:
    """One station's daily mean of each measure (null when the day had no value)."""
    return (
        hourly.filter(F.col("station_code") == station_code)
        .groupBy(F.to_date("obs_time").alias("day"))
        .agg(*[F.avg(m).alias(f"mean_{m}") for m in measures])
    )


def attach_daily_weather(ledger: DataFrame, daily: DataFrame) -> DataFrame:
    """Each ledger row with the daily means of its lookup day (actual date, else period)."""
    return ledger.withColumn("lookup_day", F.coalesce("actual_date", "period")).join(
        daily.withColumnRenamed("day", "lookup_day"), "lookup_day", "left"
    )
