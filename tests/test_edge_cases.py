"""Edge cases of the cleaning, money and ranking rules, each on a few built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.display import grouped_count, percent_text, product_label, whole_pounds
from tillroll.functions.money import rounded_ratio
from tillroll.operators import cleaning, measures, reports
from tillroll.schema import RAW_SCHEMA

D = Decimal
NNBSP = "\u202f"


# Builds one made-up invoice line; each test changes only the fields it is about.
def line(invoice="1", code="A1", desc="THING", qty=1, date="2023-06-07 09:05:00", price=1.0, cust=1, country="X"):
    return (invoice, code, desc, qty, date, price, cust, country)


def typed_of(spark, rows):
    return cleaning.enrich_lines(spark.createDataFrame(rows, RAW_SCHEMA))


def test_a_cancellation_does_not_reduce_revenue(spark):
    typed = typed_of(spark, [line("10", price=2.0), line("C10", qty=-1, price=2.0)])
    k = measures.kpis(typed).first()
    assert k.revenue == D("2.00")
    assert k.cancellation_rate_pct == D("50.00")


def test_cancellation_prefix_is_trimmed_and_case_sensitive(spark):
    typed = typed_of(spark, [line(" C1"), line("c1"), line(None), line("")])
    flags = [r.is_cancellation for r in typed.select("is_cancellation").collect()]
    assert flags == [True, False, None, False]
    k = measures.kpis(typed).first()
    assert k.raw_lines == 4
    assert k.valid_lines == 2


def test_trim_removes_only_spaces(spark):
    rows = [line(code="   "), line(code=None), line(desc="\tTAB ", country=" UK ")]
    typed = typed_of(spark, rows)
    got = [(r.stock_code, r.description, r.country) for r in typed.collect()]
    assert got == [("", "THING", "X"), (None, "THING", "X"), ("A1", "\tTAB", "UK ")]
    assert cleaning.valid_sales(typed).count() == 2


@pytest.mark.parametrize(
    "qty, price, total",
    [(3, 0.145, D("0.44")), (1, 0.001, D("0.00")), (6, 2.55, D("15.30")), (-1, 1.85, D("-1.85")), (7, 2.675, D("18.73"))],
)
def test_line_total_is_exact(spark, qty, price, total):
    typed = typed_of(spark, [line(qty=qty, price=price)])
    assert typed.first().line_total == total


def test_nan_or_huge_price_gives_null_total(spark):
    typed = typed_of(spark, [line(price=float("nan")), line(price=1e20)])
    assert [r.line_total for r in typed.collect()] == [None, None]


def test_repeats_and_null_keys(spark):
    rows = [line("1", cust=None, country=None), line("1", cust=None, country=None), line("2", cust=5, country="Y")]
    typed = typed_of(spark, rows)
    sales = cleaning.valid_sales(typed)
    k = measures.kpis(typed).first()
    assert (k.valid_lines, k.revenue, k.customers, k.countries, k.orders) == (3, D("3.00"), 1, 1, 2)
    by_country = {r.country: r.revenue for r in reports.revenue_by_country_all(sales).collect()}
    assert by_country == {None: D("2.00"), "Y": D("1.00")}
    assert [r.customer_id for r in reports.top_customers(sales).collect()] == [5]


def test_one_code_two_descriptions(spark):
    typed = typed_of(spark, [line(desc="RED MUG"), line(desc="RED  MUG"), line(desc=None)])
    sales = cleaning.valid_sales(typed)
    assert reports.top_products_by_revenue(sales).count() == 3
    assert measures.kpis(typed).first().products == 1
    split = reports.split_product_codes(sales).first()
    assert (split.stock_code, split.descriptions, split.lines) == ("A1", 2, 3)


def test_anonymous_latest_sale_sets_the_recency_anchor(spark):
    rows = [line("1", date="2023-06-01 23:59:00", cust=7), line("2", date="2023-06-03 00:01:00", cust=None)]
    sales = cleaning.valid_sales(typed_of(spark, rows))
    rfm = reports.customer_rfm_all(sales).first()
    assert (rfm.customer_id, rfm.recency_days) == (7, 2)


def test_recency_counts_calendar_days(spark):
    rows = [line("1", date="2023-06-01 23:59:00", cust=7), line("2", date="2023-06-02 00:01:00", cust=8)]
    sales = cleaning.valid_sales(typed_of(spark, rows))
    got = {r.customer_id: r.recency_days for r in reports.customer_rfm_all(sales).collect()}
    assert got == {7: 1, 8: 0}


def test_customer_without_time_has_null_recency(spark):
    rows = [line("1", date="n/a", cust=7), line("2", cust=8)]
    sales = cleaning.valid_sales(typed_of(spark, rows))
    got = {r.customer_id: r.recency_days for r in reports.customer_rfm_all(sales).collect()}
    assert got == {7: None, 8: 0}


def test_ties_break_by_lower_key_on_any_partitioning(spark):
    rows = [line(str(i), code=f"P{i % 7}", price=1.0) for i in range(70)]
    sales = cleaning.valid_sales(typed_of(spark, rows))
    for parts in (1, 3, 8):
        got = [r.stock_code for r in reports.top_products_by_revenue(sales.repartition(parts), 3).collect()]
        assert got == ["P0", "P1", "P2"]


def test_every_month_is_kept(spark):
    rows = [line(str(m), date=f"{2020 + m // 12}-{m % 12 + 1:02d}-15 10:00:00") for m in range(25)]
    sales = cleaning.valid_sales(typed_of(spark, rows))
    assert reports.revenue_by_month(sales).count() == 25


@pytest.mark.parametrize(
    "text",
    [
        "2023-06-07T09:05:00",
        "07/06/2023 09:05",
        "2023-06-07 09:05",
        "2023-6-7 9:05:00",
        "2023-02-30 10:00:00",
        " 2023-06-07 09:05:00",
        "2023-06-07 09:05:00 ",
        "2023-06-07 24:00:00",
        "2023-06-07 09:05:00.5",
        "n/a",
        "",
        None,
    ],
)
def test_bad_dates_are_null_but_the_sale_stays(spark, text):
    typed = typed_of(spark, [line(date=text)])
    row = typed.first()
    assert row.invoice_ts is None
    assert (row.year, row.month, row.year_month, row.day_of_week, row.hour) == (None,) * 5
    sales = cleaning.valid_sales(typed)
    assert reports.revenue_by_month(sales).first().year_month is None


def test_timestamps_do_not_move_with_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        typed = typed_of(spark, [line(date="2023-06-07 01:30:00")])
        row = typed.select("year_month", "day_of_week", "hour", F.unix_timestamp("invoice_ts").alias("u")).first()
        assert (row.year_month, row.day_of_week, row.hour) == ("2023-06", "Wednesday", 1)
        assert row.u == 1686101400
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_export_markets_cut_before_removing_home(spark):
    rows = [line("1", country="United Kingdom", price=9.0), line("2", country="France", price=5.0),
            line("3", country="Spain", price=1.0)]
    sales = cleaning.valid_sales(typed_of(spark, rows))
    assert [r.country for r in reports.export_markets(sales, n=2).collect()] == ["France"]


def test_empty_and_cancellation_only_inputs(spark):
    empty = typed_of(spark, [])
    k = measures.kpis(empty).first().asDict()
    assert all(v == 0 for v in k.values())
    only_cancelled = typed_of(spark, [line("C1", qty=-1), line("C2", qty=-2)])
    k = measures.kpis(only_cancelled).first()
    assert (k.raw_lines, k.cancellation_rate_pct, k.revenue, k.orders, k.avg_order_value) == (
        2,
        D("100.00"),
        D("0.00"),
        0,
        D("0.00"),
    )


def test_rejected_and_valid_lines_partition_the_input(spark):
    rows = [line(None), line("C1"), line(qty=0), line(qty=None), line(price=0.0), line(price=None),
            line(code=None), line(), line("C2", qty=None)]
    typed = typed_of(spark, rows)
    reasons = [r.reason for r in cleaning.rejected_lines(typed).collect()]
    assert reasons == ["no_invoice", "cancelled", "bad_quantity", "bad_quantity", "bad_price", "bad_price",
                       "no_stock_code", "cancelled"]
    assert cleaning.valid_sales(typed).count() + len(reasons) == len(rows)


def test_display_rounding_is_half_even(spark):
    df = spark.createDataFrame([(D("2.50"),), (D("3.50"),), (D("1234567.49"),), (D("-0.40"),)], "v decimal(38,2)")
    got = [r[0] for r in df.select(whole_pounds("v")).collect()]
    assert got == [f"£{NNBSP}2", f"£{NNBSP}4", f"£{NNBSP}1{NNBSP}234{NNBSP}567", f"£{NNBSP}0"]
    assert [r[0] for r in df.select(grouped_count("v")).collect()] == ["2", "4", f"1{NNBSP}234{NNBSP}567", "0"]


@pytest.mark.parametrize(
    "value, text",
    [(D("16.67"), "16,67 %"), (D("5.00"), "5,0 %"), (D("16.70"), "16,7 %"), (D("100.00"), "100,0 %"), (D("0.00"), "0,0 %")],
)
def test_percent_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "v decimal(38,2)")
    assert df.select(percent_text("v")).first()[0] == text


@pytest.mark.parametrize(
    "desc, label",
    [
        ("WHITE  HANGING\tHEART ", "White Hanging Heart"),
        ("SET OF 3 CRÈME ZINC NOTEBOOK", "Set Of 3 Crème Zinc Notebook"),
        (None, ""),
        ("A" * 40, "A" + "a" * 33),
        ("hELLO wORLD", "Hello World"),
    ],
)
def test_product_label(spark, desc, label):
    df = spark.createDataFrame([(desc,)], "d string")
    assert df.select(product_label("d")).first()[0] == label


def test_rounded_ratio_is_exact_half_up(spark):
    # 1 / 8 = 0.125 rounds up to 0.13 and 2 / 3 to 0.67. 4999999.95 / 10^9 = 0.00499999995 is
    # below the half-penny, so it must give 0.00 (rounding first to 6 places would give 0.01).
    rows = [(D("1.00"), 8), (D("2.00"), 3), (D("4999999.95"), 10**9), (D("0.00"), 0), (D("-1.00"), 8)]
    df = spark.createDataFrame(rows, "n decimal(38,2), d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [D("0.13"), D("0.67"), D("0.00"), D("0.00"), D("-0.13")]


def test_order_value_bands(spark):
    rows = [line("1", price=5.0), line("1", price=4.99), line("2", price=10.0), line("3", qty=100, price=10.0),
            line("4", qty=2, price=600.0), line("C5", qty=-1, price=50.0)]
    sales = cleaning.valid_sales(typed_of(spark, rows))
    got = [tuple(r) for r in reports.order_value_bands(sales).collect()]
    assert got == [(0, 10, 1, D("9.99")), (10, 100, 1, D("10.00")), (1000, None, 2, D("2200.00"))]


def test_new_and_returning_customers(spark):
    rows = [line("1", cust=1, date="2023-01-05 10:00:00"), line("2", cust=1, date="2023-02-05 10:00:00"),
            line("3", cust=2, date="2023-02-06 10:00:00"), line("4", cust=None, date="2023-02-07 10:00:00"),
            line("5", cust=3, date="n/a")]
    sales = cleaning.valid_sales(typed_of(spark, rows))
    got = [tuple(r) for r in reports.new_customers_by_month(sales).collect()]
    assert got == [("2023-01", 1, 1, 0), ("2023-02", 2, 1, 1)]


def test_cancellations_by_product(spark):
    rows = [line("1", code="A", qty=10, price=2.0), line("C2", code="A", qty=-3, price=2.0),
            line("C3", code="B", qty=-1, price=1.0), line("4", code="C", qty=5)]
    got = {r.stock_code: tuple(r)[1:] for r in reports.cancellations_by_product(typed_of(spark, rows)).collect()}
    assert got == {"A": (1, 3, D("6.00"), 10, D("30.00")), "B": (1, 1, D("1.00"), 0, D("0.00"))}


def test_an_order_without_a_value_keeps_its_own_band(spark):
    rows = [line("1", price=float("nan")), line("2", price=5.0)]
    sales = cleaning.valid_sales(typed_of(spark, rows))
    got = [tuple(r) for r in reports.order_value_bands(sales).collect()]
    assert got == [(None, None, 1, None), (0, 10, 1, D("5.00"))]


def test_display_rfm_shows_a_missing_recency_as_empty(spark):
    from tillroll.operators import presentation

    rows = [line("1", date="n/a", cust=7, qty=1000, price=2.5), line("2", cust=8, qty=2, price=1.0)]
    sales = cleaning.valid_sales(typed_of(spark, rows))
    got = [tuple(r) for r in presentation.display_customer_rfm(reports.customer_rfm(sales)).collect()]
    assert got == [(1, "7", "", "1", f"£{NNBSP}2{NNBSP}500"), (2, "8", "0", "1", f"£{NNBSP}2")]


@pytest.mark.parametrize("end", ["\n", "\r\n", " ", "\u2028"])
def test_a_date_with_anything_after_it_is_no_date(spark, end):
    assert typed_of(spark, [line(date="2023-06-07 09:05:00" + end)]).first().invoice_ts is None
