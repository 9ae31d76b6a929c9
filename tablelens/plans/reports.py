"""Category and sub-category reports as SQL table functions.

``register_reports`` defines two temporary SQL functions that SQL users call with a
named argument::

    SELECT * FROM category_statistics(p_category => 'Technology')
    SELECT * FROM subcategory_analysis(p_sub_category => :name)   -- bound parameter

Each function reads a view holding the report for every category (or sub-category),
built by the same DataFrame code as ``sales.category_statistics`` and
``sales.subcategory_analysis``, and keeps the requested one. The argument is a value:
it is compared with ``=``, never spliced into SQL text, and Catalyst pushes that
comparison below the aggregation into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.plans.sales import category_statistics, subcategory_analysis
from tablelens.sources.tables import load_known

CATEGORY_VIEW = "tablelens_category_statistics_all"
SUB_CATEGORY_VIEW = "tablelens_subcategory_analysis_all"


def register_reports(spark: SparkSession, orders: DataFrame) -> None:
    """Define (or replace) ``category_statistics`` and ``subcategory_analysis`` for SQL."""
    category_statistics(orders, None, ordered=False).createOrReplaceTempView(CATEGORY_VIEW)
    subcategory_analysis(orders, None, ordered=False).createOrReplaceTempView(SUB_CATEGORY_VIEW)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION category_statistics(p_category STRING)
        RETURNS TABLE (category STRING, order_year INT, revenue DOUBLE, no_of_orders BIGINT,
                       unique_products BIGINT, order_value DOUBLE, unit_price DOUBLE)
        RETURN SELECT * FROM {CATEGORY_VIEW} WHERE category = p_category
               ORDER BY order_year ASC NULLS FIRST, no_of_orders DESC
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION subcategory_analysis(p_sub_category STRING)
        RETURNS TABLE (region STRING, sub_category STRING, order_year INT, revenue DOUBLE,
                       quantity_bought BIGINT, orders BIGINT, cost DOUBLE, profit DOUBLE,
                       discount_value DOUBLE, undiscounted_revenue DOUBLE,
                       discount_percentage DOUBLE)
        RETURN SELECT * FROM {SUB_CATEGORY_VIEW} WHERE sub_category = p_sub_category
               ORDER BY discount_percentage DESC
        """
    )


def call_subcategory_analysis(spark: SparkSession, sub_category: str) -> DataFrame:
    """Call the registered sub-category report with a bound named argument."""
    return spark.sql(
        "SELECT * FROM subcategory_analysis(p_sub_category => :sub_category)",
        args={"sub_category": sub_category},
    )


def call_category_statistics(spark: SparkSession, category: str) -> DataFrame:
    """Call the registered category report with a bound named argument."""
    return spark.sql(
        "SELECT * FROM category_statistics(p_category => :category)",
        args={"category": category},
    )


def sales_report_functions(spark: SparkSession, location: str) -> DataFrame:
    """Register both report functions over the order lines at ``location`` and return
    the sub-category report for Tables, called from SQL."""
    register_reports(spark, load_known(spark, location, "order_lines"))
    return call_subcategory_analysis(spark, "Tables")
