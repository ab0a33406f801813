"""Entry points of the registered queries: each takes ``(spark, base_dir)``.

``base_dir`` is a folder holding the raw tables ``customers``, ``products``,
``inventory`` and ``pos_transactions`` as Parquet. Queries that need no more than cleaned tables also
take ``jobs.read_clean(spark, clean_dir)`` in its place, and then clean nothing again. Each function builds the
tables it needs with ``RetailData`` and returns a DataFrame (no action on the
result; ordered scans checkpoint their layout while the plan is built).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics as A
from ..operators import approximate as X
from ..operators import features as FE
from ..operators import insights as N
from ..operators import planning as PL
from ..operators import pricing as PR
from ..operators import purchasing as PU
from ..operators import reports as R
from . import history as H
from . import jobs as J
from .data import RetailData


def _d(spark: SparkSession, base_dir: str | RetailData) -> RetailData:
    return base_dir if isinstance(base_dir, RetailData) else RetailData(spark, base_dir)


# cleaned tables --------------------------------------------------------------
def clean_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _d(spark, base_dir).customers


def clean_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _d(spark, base_dir).products


def clean_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return _d(spark, base_dir).inventory


def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return _d(spark, base_dir).transactions


# feature tables --------------------------------------------------------------
def enriched_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _d(spark, base_dir).sales


def customer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _d(spark, base_dir).customer_features


def product_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _d(spark, base_dir).product_features


def inventory_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _d(spark, base_dir).inventory_features


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.repeat_purchase_rate(_d(spark, base_dir).customer_metrics)


def cumulative_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.cumulative_revenue(_d(spark, base_dir).lines)


# business queries ------------------------------------------------------------
def top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.top_products_by_revenue(_d(spark, base_dir).lines)


def top_categories_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.top_categories_by_revenue(_d(spark, base_dir).lines)


def monthly_sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.monthly_sales_trend(_d(spark, base_dir).lines)


def category_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.category_revenue_share(_d(spark, base_dir).lines)


def store_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.store_revenue(_d(spark, base_dir).lines)


def store_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.store_ranking(_d(spark, base_dir).lines)


def low_stock_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return A.low_stock_alerts(d.inventory, d.products)


def high_profit_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.high_profit_products(_d(spark, base_dir).lines)


def slow_moving_products(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return A.slow_moving_products(d.lines, d.inventory, d.products)


def product_demand_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.product_demand_ranking(_d(spark, base_dir).lines)


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return A.customer_rfm(d.lines, d.customers)


def category_turnover_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return A.category_turnover_sales(d.lines, d.inventory, d.products)


def sales_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.sales_by_weekday(_d(spark, base_dir).lines)


def category_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.category_scorecard(_d(spark, base_dir).lines)


def year_over_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.year_over_year(_d(spark, base_dir).lines)


# report datasets -------------------------------------------------------------
def monthly_revenue_trendline(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.monthly_revenue_trendline(_d(spark, base_dir).lines)


def monthly_order_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.monthly_order_volume(_d(spark, base_dir).lines)


def daily_moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.daily_moving_averages(_d(spark, base_dir).lines)


def weekday_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.weekday_revenue(_d(spark, base_dir).lines)


def top_products_by_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_products_by_contribution(_d(spark, base_dir).product_features)


def top_categories_with_other(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_categories_with_other(_d(spark, base_dir).lines)


def bottom_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.bottom_categories(_d(spark, base_dir).lines)


def top_category_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_category_profit(_d(spark, base_dir).lines)


def revenue_profit_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.revenue_profit_regression(_d(spark, base_dir).lines)


def portfolio_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.portfolio_matrix(_d(spark, base_dir).product_features)


def margin_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.margin_histogram(_d(spark, base_dir).lines)


def margin_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.margin_density(_d(spark, base_dir).lines)


def stock_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return R.stock_box_stats(d.inventory_features, d.products)


def stockout_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.stockout_histogram(_d(spark, base_dir).inventory_features)


def segment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.segment_distribution(_d(spark, base_dir).customer_features)


def stock_status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.stock_status_distribution(_d(spark, base_dir).inventory_features)


def abc_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.abc_distribution(_d(spark, base_dir).product_features)


def category_turnover_cogs(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return R.category_turnover_cogs(d.lines, d.inventory, d.products)


def category_mean_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.category_mean_turnover(_d(spark, base_dir).product_features)


def critical_stock_list(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return R.critical_stock_list(d.inventory_features, d.products)


def inventory_health_list(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return R.inventory_health_list(d.inventory_features, d.products)


def inventory_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return R.inventory_kpis(d.inventory_features, d.products)


def executive_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return R.executive_kpis(d.lines, d.customers)


# statistics and insights -----------------------------------------------------
def sales_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.sales_describe(_d(spark, base_dir).lines)


def sales_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.sales_moments(_d(spark, base_dir).lines)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.correlation_matrix(_d(spark, base_dir).lines)


def clv_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.clv_box_stats(_d(spark, base_dir).customer_features)


def pareto_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.pareto_concentration(_d(spark, base_dir).product_features)


def slow_moving_capital(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.slow_moving_capital(_d(spark, base_dir).product_features_wide)


def stockout_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return N.stockout_risk(d.inventory_features, d.products)


def dead_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return N.dead_stock(d.lines, d.inventory)


def customer_frequency_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.customer_frequency_ranking(_d(spark, base_dir).customer_metrics)


def top_clv_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.top_clv_customers(_d(spark, base_dir).customer_metrics)


def store_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.store_revenue_share(_d(spark, base_dir).lines)


def daily_transaction_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.daily_transaction_volume(_d(spark, base_dir).lines)


def lapsed_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return N.lapsed_customers(d.lines, d.customer_metrics)


def segment_profit_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.segment_profit_share(_d(spark, base_dir).customer_features)


def abc_value_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.abc_value_summary(_d(spark, base_dir).product_features_wide)


def discount_erosion(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return N.discount_erosion(d.lines, d.products)


def quarterly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.quarterly_growth(_d(spark, base_dir).lines)


def seasonal_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.seasonal_index(_d(spark, base_dir).lines)


# approximate aggregates ------------------------------------------------------
def approx_unique_customers_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_unique_customers_by_store(_d(spark, base_dir).lines)


def approx_line_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_line_value_quantiles(_d(spark, base_dir).lines)


def approx_customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.approx_customer_segments(_d(spark, base_dir).customer_metrics)


# validation and data quality -------------------------------------------------
def _raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    from ..sources.tables import RAW_TABLES, read_raw
    return {t: read_raw(spark, base_dir, t) for t in RAW_TABLES}


def _stored(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    from ..sources.tables import RAW_TABLES, read_as_stored
    return {t: read_as_stored(spark, base_dir, t) for t in RAW_TABLES}


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.write_quality_log(_d(spark, base_dir), J.job_folder(spark, "clean"))


# batch jobs (outputs go to a fresh folder under spark.checkpoint.dir) -------
def validate_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.validate_raw_tables(spark, base_dir, J.job_folder(spark, "validation"))


def clean_raw_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.clean_raw_tables(spark, base_dir, J.job_folder(spark, "clean"))


def build_feature_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    clean_dir = J.job_folder(spark, "clean")
    J.clean_raw_tables(spark, base_dir, clean_dir)
    return J.build_feature_tables(spark, clean_dir, J.job_folder(spark, "features"))


def publish_query_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.publish_query_tables(spark, base_dir, J.job_folder(spark, "warehouse"))


def export_query_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.export_query_results(spark, _d(spark, base_dir), J.job_folder(spark, "query_results"))


# further analyses ------------------------------------------------------------
def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.basket_size_distribution(_d(spark, base_dir).lines)


def holiday_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.holiday_uplift(_d(spark, base_dir).lines)


def category_margin_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return N.category_margin_trend(d.lines, d.products)


# planning --------------------------------------------------------------------
def stock_cover_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return PL.stock_cover_forecast(d.dated_transactions, d.inventory)


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return PL.demand_forecast(_d(spark, base_dir).dated_transactions)


def missed_refills(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return PL.missed_refills(d.dated_transactions, d.customers)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return PL.cohort_retention(d.dated_transactions, d.customers)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return PL.products_bought_together(_d(spark, base_dir).transactions)


def churn_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return PL.churn_forecast(d.dated_transactions, d.customers)


def store_product_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return PL.store_product_mix(d.transactions, d.products)


# purchasing and pricing ------------------------------------------------------
def purchase_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return J.place_purchase_orders(spark, base_dir, J.job_folder(spark, "purchasing"))


def reorder_level_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return PU.reorder_level_backtest(d.raw("inventory"), d.dated_transactions)


def discount_response(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return PR.discount_response(d.transaction_stages.with_sent_price, d.products)


def misplaced_decimal_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _d(spark, base_dir)
    return PR.misplaced_decimal_prices(d.raw("pos_transactions"), d.products)


def load_sales_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.load_sales_history(_d(spark, base_dir).raw("pos_transactions"), J.job_folder(spark, "history"))
