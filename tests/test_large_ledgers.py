"""What keeps the ledger jobs fast on large ledgers."""

from __future__ import annotations

import re
from decimal import Decimal

import numpy as np

from ledgerspark import jobs


def test_generated_ledger_code_is_small_enough_to_be_compiled(spark, sf0001, capsys):
    ledger = jobs.load_ledger(spark, sf0001)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans show their code only once they have run
    try:
        ledger.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_amounts_skip_blanks_and_tokens(spark):
    from ledgerspark.functions import to_amount

    texts = spark.createDataFrame([(t,) for t in ("", " ", "NA", "∑", "0.00", " 12.345", "-1", "x", None)], "t string")
    assert [None if r[0] is None else str(r[0]) for r in texts.select(to_amount("t")).collect()] == [None] * 5 + ["12.35", "-1.00", None, None]
    assert [r[0] is None for r in texts.select(to_amount("t", tokens=("-1",))).collect()][5:7] == [False, True]


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_monthly_summary_does_not_sort_ledger_rows_for_the_chart(spark, sf0001, capsys):
    assert "ShuffledHashJoin [path" in _plan(jobs.monthly_income_expense(spark, sf0001), capsys)


def test_enriched_ledger_is_not_sorted_for_its_lookups(spark, sf0001, capsys):
    assert _plan(jobs.ledger_enriched(spark, sf0001), capsys).count("ShuffledHashJoin [path") == 2


def test_orphan_accounts_are_added_up_before_the_chart_is_looked_up(spark, sf0001, capsys):
    plan = _plan(jobs.orphan_ledger_accounts(spark, sf0001), capsys)
    assert plan.index("LeftAnti") < plan.index("HashAggregate")
