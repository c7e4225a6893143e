"""Household ledger workbooks: dimensions, the long monthly ledger and its summaries.

A workbook arrives as a cell grid (`path, sheet, sheet_no, row_no, cells`). The chart of
accounts (`Plano_Contas`), company register (`Empresas`) and sector list (`Parametros`) are
cut by column position; each `Fluxo_de_Caixa<year>` sheet is a wide ledger of 12 monthly
blocks that is unpivoted row-locally with a generator, so the fact table never shuffles
until it is joined or aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    blank_to_null,
    extract_emails,
    parse_date,
    tax_id_digits,
    to_amount,
    to_double,
    to_long,
)
from ..operators import cell, plan_attainment, schedule_slip, split_income_expense
from ..sources.cells import sheet_rows

LEDGER_SHEET = r"^Fluxo_de_Caixa[0-9]{4}$"
LEDGER_SHEET_PREFIX = "Fluxo_de_Caixa"
# Header text of cell AB2 that marks an actual-only ledger sheet.
ACTUAL_ONLY_MARK = "Realizado"
# Movement types: E income, S fixed expense, V variable expense, I investment, T transfer.
MOVEMENT_TYPES = ("E", "S", "V", "I", "T")

LEDGER_COLUMNS = [
    "path",
    "sheet",
    "row_no",
    "period",
    "account_id",
    "account_desc",
    "counterparty",
    "planned_date",
    "planned_amount",
    "actual_date",
    "actual_amount",
    "attainment",
    "slip_days",
    "actual_date_imputed",
]


def _v(i: int) -> F.Column:
    """Cell i with 'NA' and blanks as null."""
    return blank_to_null(cell(i))


def ledger_layouts(cells: DataFrame) -> DataFrame:
    """One row per ledger sheet: year, layout (actual-only or planned and actual) and data rows."""
    rows = sheet_rows(cells, sheet_pattern=LEDGER_SHEET, sheet_prefix=LEDGER_SHEET_PREFIX)
    header = (
        rows.filter(F.col("row_no") == 2)
        .groupBy("path", "sheet")
        .agg(F.max((cell(27) == ACTUAL_ONLY_MARK).cast("int")).alias("_ao"))
    )
    data = (
        rows.filter((F.col("row_no") >= 3) & cell(0).isNotNull() & (F.trim(cell(0)) != ""))
        .groupBy("path", "sheet")
        .agg(F.count_distinct("row_no").alias("n_rows"))
    )
    sheets = rows.select("path", "sheet").distinct()
    out = sheets.join(header, ["path", "sheet"], "left").join(data, ["path", "sheet"], "left")
    actual_only = F.coalesce(F.col("_ao"), F.lit(0)) == 1
    return out.select(
        "path",
        "sheet",
        F.regexp_extract("sheet", r"([0-9]{4})$", 1).cast("int").alias("year"),
        actual_only.alias("actual_only"),
        F.when(actual_only, 27).otherwise(51).cast("int").alias("n_columns"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def _sheet_layout(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(F.col("row_no") == 2)
        .groupBy("path", "sheet")
        .agg(F.max((cell(27) == ACTUAL_ONLY_MARK).cast("int")).alias("_ao"))
    )


def load_ledger(cells: DataFrame) -> DataFrame:
    """Every yearly ledger sheet of every workbook as the long monthly ledger.

    One row per sheet row and month with a planned or an actual amount.
    """
    return ledger_entries(cells).select(*LEDGER_COLUMNS)


def ledger_entries(cells: DataFrame) -> DataFrame:
    """The long ledger with the cell texts of its dates, `planned_text` and `actual_text`.

    The layout comes
    from each sheet's header row and reaches the data rows through an equi-join on
    (path, sheet). It tells where a row's months start and how wide they are; the 12 months are
    then produced by a generator on each row. What holds for the whole sheet row is computed
    before that, and a month's cells are written once, not 12 times: the JVM only compiles
    generated methods of up to 8,000 bytes of code, and runs longer ones many times slower.
    """
    rows = sheet_rows(cells, sheet_pattern=LEDGER_SHEET, sheet_prefix=LEDGER_SHEET_PREFIX)
    layout = _sheet_layout(rows)
    data = rows.filter((F.col("row_no") >= 3) & cell(0).isNotNull() & (F.trim(cell(0)) != ""))
    data = data.join(layout, ["path", "sheet"], "left")
    ao = F.coalesce(F.col("_ao"), F.lit(0)) == 1
    data = data.select(
        "path",
        "sheet",
        "row_no",
        F.regexp_extract("sheet", r"([0-9]{4})$", 1).cast("int").alias("_year"),
        to_long(cell(0)).alias("account_id"),
        cell(1).alias("account_desc"),
        cell(2).alias("counterparty"),
        "cells",
        F.when(~ao, 3).alias("_planned"),
        F.when(ao, 3).otherwise(5).alias("_actual"),
        F.when(ao, 2).otherwise(4).alias("_width"),
    )

    def month_cell(first: str, i: int) -> F.Column:
        """Cell i of the month's planned or actual block; null without such a block."""
        return F.get("cells", F.col(first) + i + F.col("_width") * (F.col("month") - 1))

    long = data.select("*", F.explode(F.array(*[F.lit(m) for m in range(1, 13)])).alias("month")).select(
        "path",
        "sheet",
        "row_no",
        "account_id",
        "account_desc",
        "counterparty",
        F.make_date(F.col("_year"), F.col("month"), F.lit(1)).alias("period"),
        month_cell("_planned", 0).alias("dt_prev"),
        month_cell("_planned", 1).alias("vl_prev"),
        month_cell("_actual", 0).alias("dt_real"),
        month_cell("_actual", 1).alias("vl_real"),
    )
    period = F.col("period")
    blank_actual_date = F.col("dt_real").isNull() | (F.trim(F.col("dt_real")) == "")
    typed = long.select(
        "path",
        "sheet",
        "row_no",
        "period",
        "account_id",
        "account_desc",
        "counterparty",
        parse_date("dt_prev").alias("planned_date"),
        to_amount("vl_prev").alias("planned_amount"),
        F.when(blank_actual_date, period).otherwise(parse_date("dt_real")).alias("actual_date"),
        to_amount("vl_real").alias("actual_amount"),
        blank_actual_date.alias("actual_date_imputed"),
        F.col("dt_prev").alias("planned_text"),
        F.col("dt_real").alias("actual_text"),
    ).filter(F.col("planned_amount").isNotNull() | F.col("actual_amount").isNotNull())
    return typed.select(
        *LEDGER_COLUMNS[:11],
        plan_attainment("actual_amount", "planned_amount").alias("attainment"),
        schedule_slip("actual_date", "planned_date").alias("slip_days"),
        "actual_date_imputed",
        "planned_text",
        "actual_text",
    )


def load_chart_of_accounts(cells: DataFrame) -> DataFrame:
    """Accounts, groups, categories and types of each workbook flattened into one hierarchy.

    Inner joins within the workbook: an account without its group, category or type vanishes.
    """
    rows = sheet_rows(cells, sheet="Plano_Contas", first_row=3)
    accounts = rows.select(
        "path",
        to_long(_v(0)).alias("account_id"),
        to_long(_v(1)).alias("group_id"),
        to_long(_v(2)).alias("sub_id"),
        to_long(_v(3)).alias("category_id"),
        _v(4).alias("account_desc"),
        _v(5).alias("label"),
    ).filter(F.col("account_id").isNotNull())
    groups = rows.select(
        "path", to_long(_v(7)).alias("group_id"), _v(8).alias("group_desc"), _v(9).alias("type_id")
    ).filter(F.col("group_desc").isNotNull())
    categories = rows.select(
        "path", to_long(_v(11)).alias("category_id"), _v(12).alias("category_desc")
    ).filter(F.col("category_id").isNotNull())
    types = rows.select("path", _v(18).alias("type_id"), _v(19).alias("type_desc")).filter(
        F.col("type_id").isNotNull()
    )
    return (
        accounts.join(groups, ["path", "group_id"], "inner")
        .join(categories, ["path", "category_id"], "inner")
        .join(types, ["path", "type_id"], "inner")
        .select(
            "path",
            "account_id",
            "group_id",
            "sub_id",
            "category_id",
            "account_desc",
            "label",
            "group_desc",
            "type_id",
            "type_desc",
            "category_desc",
        )
    )


def load_units(cells: DataFrame) -> DataFrame:
    """Units of measure of each workbook's chart sheet, with their conversion factors."""
    rows = sheet_rows(cells, sheet="Plano_Contas", first_row=3).filter(_v(14).isNotNull())
    return rows.select(
        "path", "row_no", cell(14).alias("unit_id"), _v(15).alias("unit_desc"), to_double(_v(16)).alias("conversion")
    )


def load_companies(cells: DataFrame) -> DataFrame:
    """Company register with its sector, a clean tax id and the e-mail list."""
    rows = sheet_rows(cells, sheet="Empresas", first_row=3)
    companies = rows.select(
        "path",
        to_long(_v(0)).alias("company_id"),
        _v(1).alias("legal_name"),
        _v(2).alias("trade_name"),
        to_long(_v(4)).alias("sector_id"),
        _v(8).alias("_cnpj"),
        _v(16).alias("_email"),
        to_long(_v(11)).alias("ddi"),
        to_long(_v(12)).alias("ddd"),
        _v(13).alias("phone"),
        _v(27).alias("status"),
    ).filter(F.col("company_id").isNotNull())
    sectors = (
        sheet_rows(cells, sheet="Parametros", first_row=3)
        .select(
            "path",
            to_long(_v(0)).alias("sector_id"),
            _v(1).alias("sector_name"),
            _v(2).alias("sector_desc"),
        )
        .filter(F.col("sector_id").isNotNull())
    )
    return companies.join(sectors, ["path", "sector_id"], "left").select(
        "path",
        "company_id",
        "legal_name",
        "trade_name",
        "sector_id",
        "sector_name",
        "sector_desc",
        F.when(F.col("_cnpj").isNotNull(), tax_id_digits("_cnpj")).alias("tax_id"),
        extract_emails("_email").alias("emails"),
        "ddi",
        "ddd",
        "phone",
        "status",
    )


ENRICHED_COLUMNS = [
    "path",
    "sheet",
    "row_no",
    "period",
    "account_id",
    "account_desc",
    "group_id",
    "group_desc",
    "category_id",
    "category_desc",
    "type_id",
    "counterparty",
    "company_id",
    "tax_id",
    "sector_name",
    "emails",
    "planned_amount",
    "actual_amount",
    "actual_date",
    "income",
    "expense",
    "flag_e",
    "flag_s",
    "flag_v",
    "flag_i",
    "flag_t",
]


#: Columns of the company register that the BI table adds to those of the enriched ledger.
COMPANY_DETAILS = ("legal_name", "trade_name", "sector_id", "sector_desc", "ddi", "ddd", "phone", "status")


def enrich_ledger(
    ledger: DataFrame, chart: DataFrame, companies: DataFrame, keep: tuple[str, ...] = (), company_details: tuple[str, ...] = ()
) -> DataFrame:
    """Ledger rows with their account hierarchy, counterparty company and movement flags.

    `keep` names further ledger columns and `company_details` further company columns.

    The chart join is inner (accounts missing from the chart vanish). Companies match on the
    lower-cased, untrimmed trade name within the same workbook; several matches multiply the
    row, and a null counterparty matches nothing. Both joins are equi-joins on the workbook
    path plus a key, so AQE can split a hot counterparty's partition. They hash the chart and the
    register, which are small beside the ledger, so that no task has to sort its ledger rows.
    """
    chart_cols = chart.select(
        "path",
        "account_id",
        F.col("account_desc").alias("_chart_desc"),
        "group_id",
        "group_desc",
        "category_id",
        "category_desc",
        "type_id",
    )
    comp = companies.select(
        "path",
        F.lower("trade_name").alias("_name"),
        "company_id",
        "tax_id",
        "sector_name",
        "emails",
        *company_details,
    ).filter(F.col("_name").isNotNull())
    joined = (
        ledger.join(chart_cols.hint("shuffle_hash"), ["path", "account_id"], "inner")
        .withColumn("_name", F.lower("counterparty"))
        .join(comp.hint("shuffle_hash"), ["path", "_name"], "left")
        .withColumn("account_desc", F.col("_chart_desc"))
    )
    flags = [F.col("type_id").eqNullSafe(t).cast("int").alias(f"flag_{t.lower()}") for t in MOVEMENT_TYPES]
    return joined.select(
        *[c for c in ENRICHED_COLUMNS[:19]],
        *split_income_expense("type_id", "actual_amount"),
        *flags,
        *keep,
        *company_details,
    )


def monthly_income_expense(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Income, expense, plan and actual per workbook, month and category, each ledger row once.

    Built from the ledger and the chart directly: the company lookup only multiplies rows,
    so it is left out rather than joined and then de-duplicated. No task sorts ledger rows: the
    join hashes the small chart, and rows are added up per description before the greatest
    description is taken, as Spark sorts its input to find the greatest text.
    """
    cats = chart.select("path", "account_id", "category_id", "category_desc", "type_id").distinct()
    rows = ledger.select("path", "account_id", "period", "planned_amount", "actual_amount").join(
        cats.hint("shuffle_hash"), ["path", "account_id"], "inner"
    )
    inc, exp = split_income_expense("type_id", "actual_amount")
    sums = rows.groupBy("path", "period", "category_id", "category_desc").agg(
        F.count("*").alias("n_entries"),
        F.sum(inc).alias("income"),
        F.sum(exp).alias("expense"),
        F.sum("planned_amount").alias("planned"),
        F.sum("actual_amount").alias("actual"),
    )
    out = sums.groupBy("path", "period", "category_id").agg(
        F.max("category_desc").alias("category_desc"),
        *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in sums.schema[4:]],
    )
    return out.withColumn(
        "attainment", F.try_divide(F.col("actual").cast("double"), F.col("planned").cast("double"))
    ).withColumn("attainment", F.when(F.col("planned") != 0, F.col("attainment")))


def counterparty_totals(ledger: DataFrame) -> DataFrame:
    """Actual and planned totals and entry counts per counterparty name across workbooks."""
    # White space of any kind at the edges, no-break spaces too.
    name = F.upper(F.regexp_replace("counterparty", r"^[\s\pZ]+|[\s\pZ]+$", ""))
    return (
        ledger.filter(name != "")
        .groupBy(name.alias("name"))
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("path").alias("n_workbooks"),
            F.sum("actual_amount").alias("actual_total"),
            F.sum("planned_amount").alias("planned_total"),
        )
    )


def schedule_slip_by_account(ledger: DataFrame) -> DataFrame:
    """Lateness of actual payments against the plan, per workbook and account."""
    s = F.col("slip_days")
    return (
        ledger.filter(s.isNotNull() & ~F.col("actual_date_imputed"))
        .groupBy("path", "account_id")
        .agg(
            F.count("*").alias("n"),
            F.avg(s).alias("mean_slip"),
            F.min(s).alias("min_slip"),
            F.max(s).alias("max_slip"),
            F.count_if(s > 0).alias("n_late"),
            F.count_if(s < 0).alias("n_early"),
            F.count_if(s == 0).alias("n_on_time"),
        )
    )


def orphan_ledger_accounts(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Ledger accounts with no row in their workbook's flattened chart.

    The ledger is added up per account first, so only one row per account meets the chart.
    """
    known = chart.select("path", "account_id").distinct()
    accounts = ledger.groupBy("path", "account_id").agg(F.count("*").alias("n_rows"), F.sum("actual_amount").alias("actual_total"))
    return accounts.join(known, ["path", "account_id"], "left_anti")


def duplicate_trade_names(companies: DataFrame) -> DataFrame:
    """Trade names (lower-cased, untrimmed) held by two or more companies of a workbook."""
    return (
        companies.filter(F.col("trade_name").isNotNull())
        .groupBy("path", F.lower("trade_name").alias("name"))
        .agg(F.count("*").alias("n_companies"), F.array_sort(F.collect_list("company_id")).alias("company_ids"))
        .filter(F.col("n_companies") >= 2)
    )


def sector_monthly_expense(enriched: DataFrame) -> DataFrame:
    """Expense and income per counterparty sector and month, rows as the enriched table has them."""
    return enriched.groupBy("sector_name", "period").agg(
        F.sum("expense").alias("expense"),
        F.sum("income").alias("income"),
        F.count_distinct("path").alias("n_households"),
    )
