"""Every table job keeps its published output columns and types."""

from __future__ import annotations

import pytest

from table_checks import table_set
from tillroll.plans import table_jobs as jobs

# Output columns of each job as "name type" pairs, in order.
SCHEMAS = {
    "bought_together": "stock_code_a string, stock_code_b string, orders_both bigint, orders_a bigint, orders_b bigint, lift double",
    "cohort_retention": "cohort_month string, months_since int, customers bigint, revenue decimal(38,2), retention_pct decimal(38,2)",
    "net_sales": "invoice_no string, stock_code string, customer_id int, invoice_ts timestamp, quantity int, unit_price double, units_cancelled int, net_total decimal(28,2)",
    "price_history": "stock_code string, valid_from date, valid_to date, price decimal(18,4)",
    "refresh_reports": "report string, position int, field string, value string",
    "order_intervals_by_customer": "customer_id int, orders bigint, median_gap_days double, longest_gap_days int",
    "product_rfm": "stock_code string, recency_days int, frequency bigint, monetary decimal(38,2)",
    "trace_cancellations": "invoice_no string, stock_code string, customer_id int, invoice_ts timestamp, quantity int, last_sale_ts timestamp, days_since_sale int, units_bought bigint",
    "approx_orders_by_country": "country string, revenue decimal(38,2), orders bigint, quantity bigint",
    "calendar_columns": "invoice_ts timestamp, year int, month int, year_month string, day_of_week string, hour int",
    "cancellations_by_product": "stock_code string, cancelled_lines bigint, cancelled_units bigint, cancelled_value decimal(38,2), sold_units bigint, cancelled_unit_pct decimal(38,2)",
    "cancelled_lines": "invoice_no string, stock_code string, description string, quantity int, invoice_date string, unit_price double, customer_id int, country string, invoice_ts timestamp, is_cancellation boolean, line_total decimal(28,2), year int, month int, year_month string, day_of_week string, hour int",
    "chart_series": "series string, position int, label string, value double",
    "country_month_revenue": "country string, year_month string, revenue decimal(38,2), orders bigint, quantity bigint",
    "customer_rfm": "customer_id int, recency_days int, frequency bigint, monetary decimal(38,2)",
    "customer_rfm_all": "customer_id int, recency_days int, frequency bigint, monetary decimal(38,2)",
    "dashboard_build": "panel string, rows bigint",
    "customer_segments": "customer_id int, recency_days int, frequency bigint, monetary decimal(38,2), segment int",
    "merge_product_names": "stock_code string, description string, name string, lines bigint, revenue decimal(38,2)",
    "revenue_forecast": "run string, week_start date, stock_code string, expected double, actual decimal(38,2)",
    "customer_recommendations": "run string, customer_id int, position int, stock_code string, bought boolean",
    "load_landed_files": "drop_file string, status string, lines bigint, revenue decimal(38,2)",
    "import_source_files": "file_name string, line_no int, reason string, line string",
    "display_country_table": "position int, country string, revenue string, orders string, customers string",
    "display_customer_rfm": "position int, customer_id string, recency_days string, frequency string, monetary string",
    "display_top_customers": "position int, customer_id string, revenue string, orders string, quantity string",
    "enrich_lines": "invoice_no string, stock_code string, description string, quantity int, invoice_date string, unit_price double, customer_id int, country string, invoice_ts timestamp, is_cancellation boolean, line_total decimal(28,2), year int, month int, year_month string, day_of_week string, hour int",
    "export_markets": "country string, revenue decimal(38,2), orders bigint, customers bigint",
    "flag_cancellations": "invoice_no string, is_cancellation boolean",
    "headline_kpis": "position int, metric string, text string",
    "home_market_share": "home_revenue decimal(38,2), total_revenue decimal(38,2), home_share_pct decimal(38,2)",
    "identified_sales": "invoice_no string, stock_code string, description string, quantity int, invoice_date string, unit_price double, customer_id int, country string, invoice_ts timestamp, is_cancellation boolean, line_total decimal(28,2), year int, month int, year_month string, day_of_week string, hour int",
    "iso_weekday": "invoice_ts timestamp, iso_weekday int",
    "kpi_table": "position int, metric string, value string",
    "kpis": "raw_lines bigint, valid_lines bigint, revenue decimal(38,2), orders bigint, customers bigint, products bigint, quantity bigint, countries bigint, avg_order_value decimal(38,2), items_per_order decimal(38,2), cancellation_rate_pct decimal(38,2)",
    "kpis_by_country": "country string, raw_lines bigint, valid_lines bigint, revenue decimal(38,2), orders bigint, customers bigint, products bigint, quantity bigint, avg_order_value decimal(38,2), items_per_order decimal(38,2), cancellation_rate_pct decimal(38,2)",
    "kpis_by_month": "year_month string, raw_lines bigint, valid_lines bigint, revenue decimal(38,2), orders bigint, customers bigint, products bigint, quantity bigint, avg_order_value decimal(38,2), items_per_order decimal(38,2), cancellation_rate_pct decimal(38,2)",
    "land_lines": "invoice_no string, stock_code string, description string, quantity int, invoice_date string, unit_price double, customer_id int, country string",
    "latest_sale": "latest_ts timestamp",
    "line_quality_counts": "raw_lines bigint, cancelled_lines bigint, null_invoice_no bigint, null_stock_code bigint, zero_price bigint, bad_dates bigint, null_dates bigint, null_customers bigint, negative_not_cancelled bigint, valid_lines bigint",
    "line_total": "quantity int, unit_price double, line_total decimal(28,2)",
    "new_customers_by_month": "year_month string, active_customers bigint, new_customers bigint, returning_customers bigint",
    "order_value_bands": "lower_bound int, upper_bound int, orders bigint, revenue decimal(38,2)",
    "parse_invoice_timestamp": "invoice_date string, invoice_ts timestamp",
    "product_labels": "description string, label string",
    "product_revenue_all": "stock_code string, description string, revenue decimal(38,2), quantity_sold bigint, orders bigint",
    "read_report": "country string, revenue double, orders double, customers double",
    "rejected_lines": "invoice_no string, stock_code string, description string, quantity int, invoice_date string, unit_price double, customer_id int, country string, invoice_ts timestamp, is_cancellation boolean, line_total decimal(28,2), year int, month int, year_month string, day_of_week string, hour int, reason string",
    "report_batch_run": "report string, rows bigint",
    "report_totals_check": "report string, report_revenue decimal(38,2), kpi_revenue decimal(38,2), equal boolean",
    "revenue_by_country": "country string, revenue decimal(38,2), orders bigint, customers bigint",
    "revenue_by_country_all": "country string, revenue decimal(38,2), orders bigint, customers bigint",
    "revenue_by_hour": "hour int, revenue decimal(38,2)",
    "revenue_by_month": "year_month string, revenue decimal(38,2), orders bigint, quantity bigint",
    "revenue_by_weekday": "day_of_week string, revenue decimal(38,2)",
    "split_product_codes": "stock_code string, descriptions bigint, lines bigint",
    "top_customers": "customer_id int, revenue decimal(38,2), orders bigint, quantity bigint",
    "top_products_by_quantity": "stock_code string, description string, quantity_sold bigint",
    "top_products_by_revenue": "stock_code string, description string, revenue decimal(38,2)",
    "trim_text": "invoice_no string, stock_code string, description string, country string",
    "valid_sales": "invoice_no string, stock_code string, description string, quantity int, invoice_date string, unit_price double, customer_id int, country string, invoice_ts timestamp, is_cancellation boolean, line_total decimal(28,2), year int, month int, year_month string, day_of_week string, hour int",
    "weekday_hour_revenue": "day_of_week string, hour int, revenue decimal(38,2), orders bigint",
    "write_report": "year_month string, revenue string, orders string, quantity string",
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_output_columns_and_types(spark, name):
    df = getattr(jobs, name)(spark, table_set("sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
