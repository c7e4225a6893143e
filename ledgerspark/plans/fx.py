"""Foreign-exchange quotes: landed XML payloads to a typed daily history, and its uses.

A payload row is one request for (currency, day). Copies of a landed row share its
request id. Only the winning payload per (currency, requested day) is parsed: the choice is
an aggregate per key, and the XML decoding (`from_xml`) runs in the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import map_codes, month_start, parse_date, parse_timestamp
from ..operators import as_of_days, date_spine, latest_per_key

# Currency codes of the quote service and their ISO symbols.
CURRENCY_SYMBOLS = {
    145: "AED",
    150: "AUD",
    30: "BOB",
    165: "CAD",
    715: "CLP",
    978: "EUR",
    470: "JPY",
    660: "PEN",
    220: "USD",
    745: "UYU",
    998: "XAU",
}

QUOTE_SCHEMA = (
    "codigoMoeda long, cotacaoBoletim boolean, cotacaoContabilidade boolean, data string, tipoMoeda string, "
    "cotacoes struct<dataHoraCotacao:string, paridadeCompra:double, paridadeVenda:double, "
    "taxaCompra:double, taxaVenda:double, tipoCotacao:string, horaBoletim:string, numero:long>"
)

HISTORY_COLUMNS = [
    "currency_code",
    "requested_day",
    "symbol",
    "quote_day",
    "quote_time",
    "buy_rate",
    "sell_rate",
    "buy_parity",
    "sell_parity",
    "bulletin",
    "currency_type",
    "bulletin_number",
    "request_id",
]


def unique_payloads(payloads: DataFrame) -> DataFrame:
    """A row landed twice counts once (copies share the request id)."""
    return payloads.dropDuplicates(["request_id"])


def symbol_of(code) -> Column:
    return map_codes(code, CURRENCY_SYMBOLS, "string")


def parse_quotes(payloads: DataFrame) -> DataFrame:
    """Typed history rows from `cotacao` XML bodies (comments are ignored by the parser)."""
    x = F.from_xml(F.col("body"), QUOTE_SCHEMA)
    parsed = payloads.select("currency_code", "requested_day", "request_id", x.alias("x"))
    return parsed.select(
        "currency_code",
        "requested_day",
        symbol_of(F.col("currency_code")).alias("symbol"),
        parse_date(F.col("x.data"), ("dd/MM/yyyy",)).alias("quote_day"),
        parse_timestamp(F.col("x.cotacoes.dataHoraCotacao")).alias("quote_time"),
        F.col("x.cotacoes.taxaCompra").alias("buy_rate"),
        F.col("x.cotacoes.taxaVenda").alias("sell_rate"),
        F.col("x.cotacoes.paridadeCompra").alias("buy_parity"),
        F.col("x.cotacoes.paridadeVenda").alias("sell_parity"),
        F.col("x.cotacaoBoletim").alias("bulletin"),
        F.col("x.tipoMoeda").alias("currency_type"),
        F.col("x.cotacoes.numero").alias("bulletin_number"),
        "request_id",
    )


def winning_payloads(payloads: DataFrame) -> DataFrame:
    """Per currency and requested day, the latest successful payload (ties to the larger request id)."""
    # Copies of a landed row are identical, so filtering before de-duplicating is the same
    # and lets the filter reach the scan.
    ok = unique_payloads(payloads.filter("ok"))
    return latest_per_key(
        ok.select("currency_code", "requested_day", "fetched_at", "request_id", "body"),
        ["currency_code", "requested_day"],
        ["fetched_at", "request_id"],
    )


def refresh_fx_history(payloads: DataFrame) -> DataFrame:
    """One typed row per (currency, requested day) from its latest successful payload.

    Ties on fetch time go to the larger request id; a rerun gives the same table. A successful
    payload without a body counts: its row has no rates.
    """
    return parse_quotes(winning_payloads(payloads)).select(*HISTORY_COLUMNS)


def fx_fetch_status(payloads: DataFrame) -> DataFrame:
    """Attempts, failures, success and the last error per (currency, requested day)."""
    p = unique_payloads(payloads)
    failed = ~F.col("ok")
    last_fail = F.max(F.when(failed, F.struct("fetched_at", "request_id", "error")))
    return p.groupBy("currency_code", "requested_day").agg(
        F.count("*").alias("attempts"),
        F.count_if(failed).alias("failures"),
        F.bool_or("ok").alias("succeeded"),
        last_fail["error"].alias("last_error"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def missing_fx_requests(history: DataFrame, start: dt.date, end: dt.date, step_days: int = 1) -> DataFrame:
    """(currency, day) pairs of the request spine that the history does not hold yet.

    The spine is every step-th day of [start, end) for each code of `CURRENCY_SYMBOLS`, so a
    currency never fetched is missing on all of its days.
    """
    code_type = history.schema["currency_code"].dataType
    codes = F.explode(F.array(*[F.lit(c).cast(code_type) for c in CURRENCY_SYMBOLS]))
    codes = history.sparkSession.range(1).select(codes.alias("currency_code"))
    spine = date_spine(codes, start, end, step_days, name="requested_day")
    return spine.join(history.select("currency_code", "requested_day"), ["currency_code", "requested_day"], "left_anti")


def quotes_by_day(history: DataFrame) -> DataFrame:
    """One quote per (currency, quote day): latest quote time, then larger request id."""
    return latest_per_key(
        history.select("currency_code", "quote_day", "quote_time", "request_id", "sell_rate").filter(
            F.col("quote_day").isNotNull()
        ),
        ["currency_code", "quote_day"],
        ["quote_time", "request_id"],
    )


def fx_rates_as_of(history: DataFrame) -> DataFrame:
    """For each currency and every calendar day, the latest sell rate quoted on or before it.

    Days run from the earliest to the latest quote day of all currencies, and for each
    currency from its own first quote day.
    """
    quotes = quotes_by_day(history)
    last = quotes.agg(F.max("quote_day")).scalar()
    days = as_of_days(quotes, "currency_code", "quote_day", F.col("quote_day"), last, out_day="day")
    return days.select(
        "currency_code",
        "day",
        F.col("quote_day").alias("rate_day"),
        "sell_rate",
        F.datediff("day", "quote_day").cast("int").alias("stale_days"),
    )


def currency_pairs(history: DataFrame) -> DataFrame:
    """Distinct (code, symbol, type) triples with their day counts and range."""
    return history.groupBy("currency_code", "symbol", "currency_type").agg(
        F.count("*").alias("n_days"),
        F.min("requested_day").alias("first_day"),
        F.max("requested_day").alias("last_day"),
    )


def _rate_columns(symbols) -> list[Column]:
    return [F.max(F.when(F.col("symbol") == s, F.col("sell_rate"))).alias(f"fx_{s.lower()}") for s in sorted(symbols)]


def rate_pivot(history: DataFrame, symbols=tuple(CURRENCY_SYMBOLS.values()), day_col: str = "requested_day") -> DataFrame:
    """One row per day with `fx_<symbol>` sell-rate columns; one pass, no per-currency joins."""
    return history.groupBy(day_col).agg(*_rate_columns(symbols))


def fx_monthly_stats(history: DataFrame) -> DataFrame:
    """Monthly min, max, mean and median sell rate per currency, one value per quote day."""
    q = quotes_by_day(history)
    return q.groupBy("currency_code", month_start("quote_day").alias("month")).agg(
        F.count("sell_rate").alias("n_quotes"),
        F.min("sell_rate").alias("sell_min"),
        F.max("sell_rate").alias("sell_max"),
        F.avg("sell_rate").alias("sell_mean"),
        F.median("sell_rate").alias("sell_median"),
    )


def attach_rates(
    ledger: DataFrame, history: DataFrame, symbols=("USD", "EUR"), how: str = "inner"
) -> DataFrame:
    """Each ledger row's lookup-day sell rates, one column per symbol; amounts are not converted.

    With `how='inner'` rows are dropped whose day the history does not hold for every symbol; a
    held day without a rate keeps its rows.
    """
    held = F.size(F.collect_set("symbol")).alias("_held")
    rates = history.filter(F.col("symbol").isin(*symbols)).groupBy(F.col("requested_day").alias("lookup_day"))
    rates = rates.agg(held, *_rate_columns(symbols))
    out = ledger.withColumn("lookup_day", F.coalesce("actual_date", "period")).join(rates, "lookup_day", "left")
    if how == "inner":
        out = out.filter(F.col("_held") == len(set(symbols)))
    return out.drop("_held")
