"""Lazily built tables of one data set, shared by the queries of one run.

``RetailData(spark, base_dir)`` reads the four raw tables from ``base_dir`` and
exposes the cleaned tables and the feature tables as cached DataFrame
properties, so one query that needs, say, both sales and product features
builds each of them once. Nothing is computed until an action runs, apart from
the ordered scans (ABC position, forward fill), which checkpoint their layout
to the session's checkpoint folder.

If ``base_dir`` holds already-cleaned tables written by ``clean_raw_tables``
use ``RetailData.from_clean(...)`` to skip the cleaning work.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions.ordering import materialize, store
from ..operators import cleaning, features
from ..sources.tables import read_raw


class RetailData:
    def __init__(self, spark: SparkSession, base_dir: str, cleaned: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._cleaned = cleaned or {}

    @classmethod
    def from_clean(cls, spark: SparkSession, tables: dict[str, DataFrame]) -> "RetailData":
        """Start from cleaned tables (keys customers, products, inventory, transactions)."""
        return cls(spark, "", cleaned=tables)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base_dir, name)

    # cleaned tables -------------------------------------------------------
    @cached_property
    def customer_stages(self) -> cleaning.CustomerStages:
        return cleaning.customer_stages(self.raw("customers"))

    @cached_property
    def transaction_stages(self) -> cleaning.TransactionStages:
        return cleaning.transaction_stages(self.raw("pos_transactions"))

    @cached_property
    def customers(self) -> DataFrame:
        if "customers" in self._cleaned:
            return self._cleaned["customers"]
        return self.customer_stages.cleaned

    @cached_property
    def products(self) -> DataFrame:
        if "products" in self._cleaned:
            return self._cleaned["products"]
        return cleaning.clean_products(self.raw("products"))

    @cached_property
    def inventory(self) -> DataFrame:
        if "inventory" in self._cleaned:
            return self._cleaned["inventory"]
        return cleaning.clean_inventory(self.raw("inventory"))

    @cached_property
    def transactions(self) -> DataFrame:
        if "transactions" in self._cleaned:
            return self._cleaned["transactions"]
        return self.transaction_stages.cleaned

    @cached_property
    def dated_transactions(self) -> DataFrame:
        """Cleaned lines whose sale time was read from the feed. Filled times all fall on the last day."""
        return self.transaction_stages.dated

    # features -------------------------------------------------------------
    @cached_property
    def lines(self) -> DataFrame:
        """Sales lines without the customer segment (same rows as ``sales``)."""
        return features.sales_lines(self.transactions, self.products)

    @cached_property
    def stored_lines(self) -> DataFrame:
        """The same as ``lines``, for jobs that read them many times: cleaned and joined with the catalogue once.

        Figures that follow from a line's other columns are not stored."""
        return features.line_features(store(features.attach_products(self.transactions, self.products)))

    @cached_property
    def customer_metrics(self) -> DataFrame:
        """Customer figures without the value segment, which needs percentiles over all of them."""
        return materialize(features.customer_metrics(self.customers, self.lines))

    @cached_property
    def customer_features(self) -> DataFrame:
        return features.customer_segments(self.customer_metrics)

    @cached_property
    def sales(self) -> DataFrame:
        return features.enriched_sales(self.lines, self.customer_features)

    @cached_property
    def product_features_wide(self) -> DataFrame:
        """Product features with two helper columns (stock and inventory cost of the row)."""
        return features.product_features(self.products, self.inventory, self.lines)

    @cached_property
    def product_features(self) -> DataFrame:
        return features.public_product_features(self.product_features_wide)

    @cached_property
    def inventory_features(self) -> DataFrame:
        return features.inventory_features(self.inventory)
