"""Product queries: sales performance, market basket analysis, descriptions and stock codes."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets, catalog
from tillbook.operators.centrality import compute_pagerank
from tillbook.operators.similarity import find_similar_texts
from tillbook.primitives.scratch import new_work_folder
from tillbook.queries.results import cast_decimals_to_double
from tillbook.sources.tables import read_table, read_tables, write_table


def _load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.build_basket_items(
        *read_tables(spark, data_dir, "invoice_items", "products")
    )


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each country and month."""
    tables = read_tables(spark, data_dir, "invoices", "invoice_items", "products")
    return cast_decimals_to_double(catalog.top_by_country_month(*tables))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products and classify them by cumulative net revenue: A (first 80%), B (next 15%) or C (the rest)."""
    tables = read_tables(
        spark, data_dir, "invoice_items", "cancellation_items", "products"
    )
    return cast_decimals_to_double(catalog.assign_abc_classes(*tables))


def product_cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cancellation rate and flag rates that are significantly higher than expected."""
    tables = read_tables(
        spark, data_dir, "invoice_items", "cancellation_items", "products"
    )
    return cast_decimals_to_double(catalog.compute_cancellation_rates(*tables))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product, by shared invoice count."""
    return baskets.find_frequently_bought_together(_load_basket_items(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products with support of at least 0.1% and at least ten invoices."""
    return baskets.find_frequent_itemsets(_load_basket_items(spark, data_dir))


def anchor_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return compute_pagerank(_load_basket_items(spark, data_dir))


def description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the effective-dated description history of each staged stock code."""
    history_df = catalog.description_history(
        read_table(spark, data_dir, "staged_lines")
    )
    return write_table(history_df, new_work_folder(spark, "description-history"))


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of staged descriptions with a trigram similarity of at least 0.8."""
    return find_similar_texts(
        read_table(spark, data_dir, "staged_lines"), "description"
    )


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw stock code to a cluster of codes connected by shared descriptions."""
    return catalog.cluster_stock_codes(read_table(spark, data_dir, "raw_lines"))
