"""Key, constraint and control total checks. Parquet does not enforce constraints, so they run as queries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.aggregates import total, sum_if
from tillbook.functions.rows import explode_rows
from tillbook.operators.rules import not_null
from tillbook.primitives.grouping import count_copies, lookup_join, union_all

Tables = Mapping[str, DataFrame]

PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "stock_code",
    "invoices": "invoice_no",
}

# Constraint name -> (child table, key, parent table). Cancellations have no foreign keys.
FOREIGN_KEYS = {
    "items_to_invoices": ("invoice_items", "invoice_no", "invoices"),
    "items_to_products": ("invoice_items", "stock_code", "products"),
    "invoices_to_customers": ("invoices", "customer_id", "customers"),
}


def count_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count child rows whose non-null key is missing from the parent. Each key is looked up only once."""
    parent_keys = parent_df.select(key).distinct().withColumn("known", F.lit(True))
    key_counts = count_copies(child_df.select(key).dropna()).join(
        parent_keys, key, "left"
    )
    is_orphan = F.col("known").isNull()
    return key_counts.agg(
        total("copies").alias("rows_checked"),
        sum_if(is_orphan, F.col("copies")).alias("violations"),
        F.count_if(is_orphan).alias("missing_keys"),
    )


def find_missing_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys missing from the parent, with their child row counts in `copies`."""
    return count_copies(child_df.select(key).dropna()).join(parent_df, key, "left_anti")


def foreign_key_report(tables: Tables) -> DataFrame:
    """Return one row of violation counts per foreign key in the stored tables."""
    return union_all(
        [
            count_orphans(tables[child], tables[parent], key).select(
                F.lit(name).alias("constraint_name"), "*"
            )
            for name, (child, key, parent) in FOREIGN_KEYS.items()
        ]
    )


def constraint_report(tables: Tables) -> DataFrame:
    """Count violations of each primary key, not-null and positive-value constraint, scanning each table once."""

    def count_null_or_duplicate_keys(key: str) -> Column:
        return F.count("*") - F.count_distinct(key)

    violations = {
        "customers": {"customers_key": count_null_or_duplicate_keys("customer_id")},
        "products": {
            "products_key": count_null_or_duplicate_keys("stock_code"),
            "is_product_not_null": F.count_if(F.col("is_product").isNull()),
        },
        "invoices": {"invoices_key": count_null_or_duplicate_keys("invoice_no")},
        "invoice_items": {
            "item_quantity_positive": F.count_if(F.col("quantity") <= 0),
            "item_price_positive": F.count_if(F.col("unit_price") <= 0),
        },
    }
    return union_all(
        [
            tables[table].select(
                explode_rows(
                    {
                        "constraint_name": n,
                        "rows_checked": F.count("*"),
                        "violations": v,
                    }
                    for n, v in counts.items()
                )
            )
            for table, counts in violations.items()
        ]
    )


def compute_table_totals(tables: Tables) -> DataFrame:
    """Return the `row_count` of each warehouse table, plus the `total` amount for line item tables."""

    def summarize_table(name: str) -> DataFrame:
        amount = (
            total("line_total")
            if "line_total" in schemas.WAREHOUSE_TABLES[name].names
            else F.lit(None)
        )
        return tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            amount.alias("total"),
        )

    return union_all([summarize_table(name) for name in schemas.WAREHOUSE_TABLES])


def compute_control_totals(
    stored: Tables, sales: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Reconcile the row counts and amounts of the stored tables against the staging files.

    Expected totals are computed directly from the staged lines, so they also validate how the tables were built.
    """
    return _compare_totals(stored, _build_expected_rows(sales, cancellations))


def compute_merge_control_totals(
    stored: Tables, pre_merge: Tables, sales: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Compute control totals for a merge, expecting the pre-merge rows minus replaced items plus new rows."""
    staged = _build_expected_rows(sales, cancellations)
    prior_cancellations = pre_merge["cancellation_items"]
    retained_items = lookup_join(
        pre_merge["invoice_items"], staged["invoices"], ["invoice_no"], "left_anti"
    )
    expected = {
        table: pre_merge[table]
        .select(key)
        .union(staged[table].join(pre_merge[table], key, "left_anti"))
        for table, key in PRIMARY_KEYS.items()
    }
    expected["invoice_items"] = union_all([retained_items, sales])
    expected["cancellation_items"] = prior_cancellations.union(
        cancellations.select(*prior_cancellations.columns).exceptAll(
            prior_cancellations
        )
    )
    return _compare_totals(stored, expected)


def _build_expected_rows(
    sales: DataFrame, cancellations: DataFrame
) -> dict[str, DataFrame]:
    """Derive each table's expected rows from the staging files. Each key is read in a single-column scan."""
    distinct_keys = {
        table: sales.select(key).dropna().distinct()
        for table, key in PRIMARY_KEYS.items()
    }
    return distinct_keys | {"invoice_items": sales, "cancellation_items": cancellations}


def _compare_totals(actual: Tables, expected: Tables) -> DataFrame:
    sides = {"actual": actual, "expected": expected}

    def select_amounts(side: str, table: str) -> DataFrame:
        amount = F.lit(None) if table in PRIMARY_KEYS else F.col("line_total")
        return sides[side][table].select(
            F.lit(f"{side} {table}").alias("part"), amount.alias("amount")
        )

    def build_check(table: str, metric: str) -> dict:
        values = {
            side: sum_if(F.col("part") == f"{side} {table}", F.col(metric))
            for side in sides
        }
        return {"check_name": f"{table}_{metric}"} | {
            side: v.cast(schemas.MONEY_SUM) for side, v in values.items()
        }

    amounts_df = union_all(
        [select_amounts(side, table) for side in sides for table in expected]
    )
    totals_df = amounts_df.groupBy("part").agg(
        F.count("*").alias("rows"), F.sum("amount").alias("total")
    )
    checks = [build_check(table, "rows") for table in expected]
    checks += [
        build_check(table, "total") for table in expected if table not in PRIMARY_KEYS
    ]
    return totals_df.select(explode_rows(checks)).withColumn(
        "ok", F.col("actual").eqNullSafe(F.col("expected"))
    )


def find_amount_overflows(lines: DataFrame) -> DataFrame:
    """Return the lines whose `line_total` overflows the decimal type of the stored tables."""
    return lines.filter(
        F.col("line_total").isNotNull()
        & F.col("line_total").try_cast(schemas.MONEY).isNull()
    )


def diff_items(staged_items: DataFrame, stored_items: DataFrame) -> DataFrame:
    """Compare each staged invoice with its stored items, matching identical lines one-to-one.

    Lines containing a null never match. Stored items of other invoices are filtered out before grouping.
    """
    columns = schemas.INVOICE_ITEMS.names
    existing_items = lookup_join(
        stored_items,
        staged_items.select("invoice_no").distinct(),
        ["invoice_no"],
        "left_semi",
    )
    is_staged = F.col("is_staged")
    line_counts = (
        staged_items.select(*columns, F.lit(True).alias("is_staged"))
        .unionByName(existing_items.select(*columns, F.lit(False).alias("is_staged")))
        .groupBy(*columns)
        .agg(
            F.count_if(is_staged).alias("staged"),
            F.count_if(~is_staged).alias("stored"),
        )
    )
    match_count = F.when(not_null(*columns), F.least("staged", "stored")).otherwise(0)
    only_staged = F.sum(F.col("staged") - match_count)
    only_stored = F.sum(F.col("stored") - match_count)
    status = F.when(F.sum("stored") == 0, "not_stored").when(
        only_staged + only_stored == 0, "same"
    )
    return line_counts.groupBy("invoice_no").agg(
        only_staged.alias("only_staged"),
        only_stored.alias("only_stored"),
        total((F.col("staged") - F.col("stored")) * F.col("line_total")).alias(
            "amount_difference"
        ),
        status.otherwise("different").alias("status"),
    )
