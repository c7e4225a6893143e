"""Entry points: one function per job, each taking (spark, source_dir).

`source_dir` is a folder of landing tables, one `<name>.parquet` dataset each. Every function
returns a lazy DataFrame; nothing is collected. The heavy lifting lives in `plans/`, where each
job is also available as a function of DataFrames for use on other inputs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import bi as _bi
from .plans import clustering as _clustering
from .plans import commodities as _commodities
from .plans import credit as _credit
from .plans import faces as _faces
from .plans import fx as _fx
from .plans import ledger as _ledger
from .plans import limits as _limits
from .plans import terms as _terms
from .plans import trade as _trade
from .plans import weather as _weather
from .plans import workbooks as _workbooks
from .sources import html as _html
from .sources.landing import read_landing
from .session import work_dir
from .streaming import ingest as _ingest


def _cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cells of all workbooks that have the sheets they need."""
    return _workbooks.complete_workbooks(read_landing(spark, source_dir, "cashbook_cells"))


# --- ledger workbooks ------------------------------------------------------------------


def ledger_layouts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Layout and data-row count of every yearly ledger sheet."""
    return _ledger.ledger_layouts(_cells(spark, source_dir))


def load_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The long monthly ledger of planned and actual entries of every workbook."""
    return _ledger.load_ledger(_cells(spark, source_dir))


def load_chart_of_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flattened account hierarchy of every workbook."""
    return _ledger.load_chart_of_accounts(_cells(spark, source_dir))


def load_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company register of every workbook, with sectors, tax ids and e-mails."""
    return _ledger.load_companies(_cells(spark, source_dir))


def load_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """The units of measure of every workbook and their conversion factors."""
    return _ledger.load_units(_cells(spark, source_dir))


def workbook_load_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why a strict load refuses a workbook: missing sheets and unreadable ledger dates."""
    return _workbooks.workbook_load_errors(read_landing(spark, source_dir, "cashbook_cells"))


def ledger_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows with hierarchy, counterparty company, flags, income and expense."""
    cells = _cells(spark, source_dir)
    return _ledger.enrich_ledger(
        _ledger.load_ledger(cells), _ledger.load_chart_of_accounts(cells), _ledger.load_companies(cells)
    )


def monthly_income_expense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Income, expense and plan attainment per workbook, month and category."""
    cells = _cells(spark, source_dir)
    return _ledger.monthly_income_expense(_ledger.load_ledger(cells), _ledger.load_chart_of_accounts(cells))


def counterparty_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals and entry counts per counterparty name across all workbooks."""
    return _ledger.counterparty_totals(_ledger.load_ledger(_cells(spark, source_dir)))


def schedule_slip_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lateness of actual payments against the plan per workbook and account."""
    return _ledger.schedule_slip_by_account(_ledger.load_ledger(_cells(spark, source_dir)))


def orphan_ledger_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger accounts missing from their workbook's chart of accounts."""
    cells = _cells(spark, source_dir)
    return _ledger.orphan_ledger_accounts(_ledger.load_ledger(cells), _ledger.load_chart_of_accounts(cells))


def duplicate_trade_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade names shared by several companies of one workbook."""
    return _ledger.duplicate_trade_names(_ledger.load_companies(_cells(spark, source_dir)))


def sector_monthly_expense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expense and income per counterparty sector and month across households."""
    return _ledger.sector_monthly_expense(ledger_enriched(spark, source_dir))


# --- outlier limits and clusters -------------------------------------------------------


def ledger_iqr_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles and outlier fences of ledger measures at ten calendar grains."""
    return _limits.iqr_limits(_limits.measured_values(_ledger.load_ledger(_cells(spark, source_dir))))


def ledger_outlier_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values strictly outside their group's fences at each of the ten grains."""
    return _limits.count_outliers(_limits.measured_values(_ledger.load_ledger(_cells(spark, source_dir))))


def approx_ledger_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate monthly quartiles and fences of ledger measures, for very large ledgers."""
    return _limits.approx_quartiles(_limits.measured_values(_ledger.load_ledger(_cells(spark, source_dir))))


def cluster_ledger_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven k-means clusters of enriched ledger rows on account, amounts and type flags."""
    enriched = ledger_enriched(spark, source_dir)
    return _clustering.cluster_entries(enriched, ["path", "sheet", "row_no", "period", "company_id"])


# --- foreign exchange ------------------------------------------------------------------


def _fx_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fx.refresh_fx_history(read_landing(spark, source_dir, "fx_payloads"))


def refresh_fx_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed daily FX history from the landed quote payloads."""
    return _fx_history(spark, source_dir)


def fx_fetch_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch attempts, failures and last error per currency and requested day."""
    return _fx.fx_fetch_status(read_landing(spark, source_dir, "fx_payloads"))


def missing_fx_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency-days of the 2024 request spine the FX history does not hold."""
    return _fx.missing_fx_requests(_fx_history(spark, source_dir), _dt.date(2024, 1, 1), _dt.date(2025, 1, 1), 1)


def fx_rates_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest sell rate on or before every calendar day, per currency."""
    return _fx.fx_rates_as_of(_fx_history(spark, source_dir))


def currency_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct currency code, symbol and type triples of the FX history."""
    return _fx.currency_pairs(_fx_history(spark, source_dir))


def fx_rate_pivot_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per requested day with one sell-rate column per currency."""
    return _fx.rate_pivot(_fx_history(spark, source_dir))


def fx_monthly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sell-rate statistics per currency."""
    return _fx.fx_monthly_stats(_fx_history(spark, source_dir))


def ledger_with_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger entries with that day's USD and EUR sell rates, kept only when both exist."""
    ledger = _ledger.load_ledger(_cells(spark, source_dir))
    out = _fx.attach_rates(ledger, _fx_history(spark, source_dir), ("USD", "EUR"), how="inner")
    return out.select("path", "sheet", "row_no", "period", "lookup_day", "actual_amount", "fx_usd", "fx_eur")


# --- weather ---------------------------------------------------------------------------

# Reference date of the weather reload rule and the station that enriches the ledger.
WEATHER_AS_OF = _dt.date(2024, 12, 31)
LEDGER_STATION = "Q000"


def _hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    return _weather.load_weather_hourly(read_landing(spark, source_dir, "weather_lines"))


def load_weather_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly station observations, the latest download of each hour winning."""
    return _hourly(spark, source_dir)


def incomplete_weather_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station years to reload: the current year and years without a December reading."""
    return _weather.incomplete_weather_years(_hourly(spark, source_dir), WEATHER_AS_OF)


def weather_station_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station with its coordinates, founding date and observed range."""
    return _weather.weather_station_catalog(_hourly(spark, source_dir))


def weather_missing_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and empty hours per station and day."""
    return _weather.weather_missing_hours(_hourly(spark, source_dir))


def weather_rollup_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day: min, max, mean and median of each hourly measure."""
    return _weather.weather_rollup(_hourly(spark, source_dir))


def weather_rollup_4h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station, day and 4-hour bucket (0 to 5, half-open): min, max, mean and median of
    each hourly measure, with first and last reading and hour count."""
    return _weather.weather_rollup(_hourly(spark, source_dir), hours=4)


def weather_outlier_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly readings outside the interquartile fences of their station, month and measure."""
    return _weather.outlier_readings(_hourly(spark, source_dir))


def ledger_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger entries with one station's daily weather means for their day."""
    ledger = _ledger.load_ledger(_cells(spark, source_dir))
    daily = _weather.daily_means(_hourly(spark, source_dir), LEDGER_STATION)
    out = _weather.attach_daily_weather(ledger, daily)
    return out.select(
        "path", "sheet", "row_no", "period", "lookup_day", *[f"mean_{m}" for m in _weather.LEDGER_WEATHER_MEASURES]
    )


# --- credit rates ----------------------------------------------------------------------

# Institutions chosen for the benchmark: those whose name contains any of these patterns.
BENCHMARK_PATTERNS = ("s.a.",)


def _rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _credit.load_credit_rates(read_landing(spark, source_dir, "rate_cells"))


def load_credit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed credit rates per product, rate basis and institution."""
    return _rates(spark, source_dir)


def unknown_rate_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit product and rate-basis labels that the code lists lack, with row counts: the
    rows whose codes and composite rate ids come out null."""
    return _credit.unknown_rate_labels(_rates(spark, source_dir))


def credit_rate_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product and basis codes and composite rate ids of the credit rates."""
    return _credit.credit_rate_codes(_rates(spark, source_dir))


def credit_rate_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chosen banks' rates beside min, max, mean and median over all banks."""
    return _credit.credit_rate_benchmark(_rates(spark, source_dir), BENCHMARK_PATTERNS)


def credit_rate_product_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market statistics of credit rates per product, basis and period."""
    return _credit.credit_rate_product_stats(_rates(spark, source_dir))


# --- commodity prices ------------------------------------------------------------------


def _prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return _commodities.load_commodity_prices(
        read_landing(spark, source_dir, "price_cells"), read_landing(spark, source_dir, "price_catalog")
    )


def uncatalogued_price_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price files whose indicator the catalog lacks, with their row counts: rows the
    labelled series leaves out."""
    return _commodities.uncatalogued_files(
        read_landing(spark, source_dir, "price_cells"), read_landing(spark, source_dir, "price_catalog")
    )


def load_commodity_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled commodity price series keyed by indicator and date."""
    return _prices(spark, source_dir)


def commodity_monthly_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly BRL price statistics per commodity indicator."""
    return _commodities.commodity_monthly_stats(_prices(spark, source_dir))


# --- foreign trade ---------------------------------------------------------------------

# Request plan of the trade feed: quarterly windows over the covered span, both directions.
TRADE_PLAN = ("201901", "202412", 3, (1, 2))


def _trade_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landing(spark, source_dir, "trade_payloads")


def refresh_trade_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed trade records of the latest successful response per window."""
    return _trade.refresh_trade_history(_trade_payloads(spark, source_dir))


def trade_fetch_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """One status row per trade request."""
    return _trade.trade_fetch_status(_trade_payloads(spark, source_dir))


def pending_trade_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planned windows and directions with no successful stored response."""
    start, end, step, directions = TRADE_PLAN
    return _trade.pending_trade_windows(_trade_payloads(spark, source_dir), start, end, step, directions)


def trade_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trade of the default product basket by country and direction."""
    return _trade.trade_summary(_trade_payloads(spark, source_dir))


def trade_request_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trade of the default product basket by all dimensions."""
    return _trade.trade_request(_trade_payloads(spark, source_dir))


def trade_by_product_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trade per product code and direction."""
    return _trade.trade_by_product_month(_trade_payloads(spark, source_dir))


# --- terms of office -------------------------------------------------------------------

# Day that closes a term still open ("atualidade") for lookups.
TERMS_AS_OF = _dt.date(2024, 12, 31)


def _term_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landing(spark, source_dir, "term_pages")


def html_table_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first HTML table of every term page as a span-expanded cell grid."""
    return _html.html_table_cells(_term_pages(spark, source_dir))


def load_office_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interval table of office holders from the latest term page."""
    return _terms.load_office_terms(_term_pages(spark, source_dir)).orderBy("id")


def ledger_office_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ledger entry with the office term in force on its day."""
    ledger = _ledger.load_ledger(_cells(spark, source_dir))
    terms = _terms.load_office_terms(_term_pages(spark, source_dir))
    out = _terms.ledger_office_term(ledger, terms, TERMS_AS_OF)
    return out.select("path", "sheet", "row_no", "period", "lookup_day", "term_id")


# --- gallery matching ------------------------------------------------------------------

# Largest Euclidean distance between embeddings that still counts as the same person.
FACE_TOLERANCE = 0.5


def _faces_in(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_landing(spark, source_dir, "face_items"), read_landing(spark, source_dir, "people")


def person_display_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """One display name per person row."""
    return _faces.person_display_names(read_landing(spark, source_dir, "people"))


def enroll_gallery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gallery images with status and label; single-face images are enrolled."""
    return _faces.enroll_gallery(*_faces_in(spark, source_dir))


def match_probe_faces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest enrolled face within tolerance for every probe face."""
    return _faces.match_probe_faces(*_faces_in(spark, source_dir), tolerance=FACE_TOLERANCE)


def approx_match_probe_faces(spark: SparkSession, source_dir: str) -> DataFrame:
    """LSH-based approximate probe labelling for large galleries."""
    out = _faces.match_probe_faces(*_faces_in(spark, source_dir), tolerance=FACE_TOLERANCE, approximate=True)
    return out.drop("candidates")


def group_unknown_faces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmatched probe faces grouped by person, so that each stranger needs naming only once."""
    return _faces.group_unknown_faces(*_faces_in(spark, source_dir), tolerance=FACE_TOLERANCE)


def gallery_match_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combined report of gallery images, probe faces and faceless probes."""
    return _faces.gallery_match_report(*_faces_in(spark, source_dir), tolerance=FACE_TOLERANCE)


# --- streaming ingestion ---------------------------------------------------------------
# Each run streams the landing table into a fresh history table under the shared
# checkpoint folder and returns that table, so the result equals the batch job.


def _landing_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def stream_fx_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """FX payloads ingested as a restartable stream into the daily history."""
    base = work_dir(spark, "stream_fx")
    _ingest.stream_fx_ingest(spark, _landing_path(source_dir, "fx_payloads"), f"{base}/history", f"{base}/checkpoint")
    return _ingest.read_fx_history(spark, f"{base}/history")


def stream_trade_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade responses ingested as a restartable stream into the trade history."""
    base = work_dir(spark, "stream_trade")
    _ingest.stream_trade_ingest(
        spark, _landing_path(source_dir, "trade_payloads"), f"{base}/history", f"{base}/status", f"{base}/checkpoint"
    )
    return _ingest.read_trade_history(spark, f"{base}/history")


def stream_weather_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly observations upserted from landing archive lines as a stream."""
    base = work_dir(spark, "stream_weather")
    _ingest.stream_weather_upsert(spark, _landing_path(source_dir, "weather_lines"), f"{base}/history", f"{base}/checkpoint")
    return _ingest.read_weather_history(spark, f"{base}/history")


def stream_weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily statistics of every station measure, kept current by a stream of archive lines."""
    base = work_dir(spark, "stream_weather_daily")
    landing, tables = _landing_path(source_dir, "weather_lines"), (f"{base}/hourly", f"{base}/daily")
    _ingest.stream_weather_daily(spark, landing, *tables, f"{base}/checkpoint")
    return _ingest.read_weather_daily(spark, tables[1])


def stream_ledger_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newly landed ledger workbooks ingested as a restartable stream into the long ledger."""
    base = work_dir(spark, "stream_ledger")
    _ingest.stream_ledger_ingest(spark, _landing_path(source_dir, "cashbook_cells"), f"{base}/history", f"{base}/checkpoint")
    return _ingest.read_ledger_history(spark, f"{base}/history")


# --- BI table, reports and the daily run -----------------------------------------------


def build_ledger_bi_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full BI table: ledger, hierarchy, companies, flags, cluster, FX, office term, weather."""
    return _bi.build_ledger_bi_table(
        _cells(spark, source_dir),
        read_landing(spark, source_dir, "fx_payloads"),
        _term_pages(spark, source_dir),
        read_landing(spark, source_dir, "weather_lines"),
        TERMS_AS_OF,
        LEDGER_STATION,
    )


def export_ledger_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The BI table as spreadsheet reports, one bounded workbook per household and year."""
    return _bi.export_workbooks(build_ledger_bi_table(spark, source_dir))


def daily_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All feeds and workbook jobs in the project's order, written under a fresh run folder."""
    out_dir = work_dir(spark, "daily_run")
    return _bi.daily_refresh_run(spark, source_dir, out_dir, TERMS_AS_OF, LEDGER_STATION)
