"""Tests for the atomicity and idempotency of loads, merges and ledger writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, create_lines_df
from tillbook import schemas
from tillbook.errors import ControlTotalMismatch
from tillbook.operators import invoices, modeling, reports, revenue
from tillbook.operators.orders import orders
from tillbook.plans import erase, item_ids, load, update
from tillbook.plans.ledger import MonthlyLedger
from tillbook.queries.loading import load_verify
from tillbook.sources.tables import read_tables, read_warehouse_tables
from tillbook.sources.warehouse import DraftVersion, Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_multi_table_update_is_atomic(spark, warehouse):
    old_version = warehouse.publish({"one": spark.range(1), "two": spark.range(1)})
    with pytest.raises(KeyboardInterrupt), warehouse.update() as draft:
        draft.replace("one", spark.range(9))
        raise KeyboardInterrupt
    with warehouse.update() as draft:
        draft.replace("one", spark.range(2))
        draft.append("two", spark.range(1))
        assert [table.count() for table in warehouse.live().values()] == [1, 1]
    assert [table.count() for table in warehouse.live().values()] == [2, 2]
    assert [table.count() for table in old_version.values()] == [1, 1]


def upsert(warehouse, rows):
    updates_df = create_df(warehouse.spark, "id long, units int", rows)
    with warehouse.update() as draft:
        draft.upsert("stock", updates_df, "id", keys=updates_df)
    return draft


def test_upsert_rewrites_only_affected_key_ranges_after_unsorted_load(spark, warehouse):
    items = spark.range(0, 8_000, numPartitions=40).selectExpr(
        "printf('%06d', id % 200) AS invoice_no", "id"
    )
    old_df = warehouse.publish({"invoice_items": items})["invoice_items"]
    updates_df = create_df(
        spark, items.schema, [(f"{number:06d}", -1) for number in (100, 101, 102, 900)]
    )
    with warehouse.update() as draft:
        draft.upsert("invoice_items", updates_df, "invoice_no", keys=updates_df)
    assert_same_rows(
        draft["invoice_items"],
        old_df.join(updates_df, "invoice_no", "left_anti").union(updates_df),
    )
    assert (
        len(old_df.inputFiles()) == 8
        and len(set(old_df.inputFiles()) - set(draft["invoice_items"].inputFiles()))
        <= 2
    )


def test_repeated_upserts_into_unkeyed_table_keep_folder_count_stable(
    spark, warehouse, as_on_a_cluster
):
    warehouse.publish(
        {"stock": spark.range(0, 100, numPartitions=10).withColumn("units", F.lit(1))}
    )
    drafts = [upsert(warehouse, [(5, units), (500, units)]) for units in range(20)]
    assert len({len(draft.tables["stock"]["folders"]) for draft in drafts}) == 1
    assert_same_rows(
        drafts[-1]["stock"],
        [(key, 19 if key in (5, 500) else 1) for key in (*range(100), 500)],
    )


def test_skewed_key_is_split_across_ranges(spark, warehouse):
    with warehouse.update() as draft:
        draft.replace(
            "stock",
            spark.range(9_000).selectExpr(
                "if(id % 3 = 0, 7, id) AS id", "int(id) AS units"
            ),
            "id",
        )
    assert max(folder["rows"] for folder in draft.tables["stock"]["folders"]) < 2_000
    assert_same_rows(upsert(warehouse, [(7, -1)])["stock"].filter("id = 7"), [(7, -1)])


def test_small_folders_are_compacted_and_cleanup_skips_earlier_runs(spark, warehouse):
    earlier_run = upsert(Warehouse(spark, warehouse.root), [(0, 0)])
    earlier_folder = Path(
        warehouse.root, earlier_run.tables["stock"]["folders"][0]["path"]
    )
    for key in range(1, 20):
        draft = upsert(warehouse, [(key, key)])
    assert len(draft.tables["stock"]["folders"]) == 5
    warehouse.discard_superseded()
    assert_same_rows(warehouse.live()["stock"], [(key, key) for key in range(20)])
    assert warehouse.superseded_folders() == [f"file:{earlier_folder}"]


def test_second_concurrent_commit_fails(spark, warehouse):
    with pytest.raises(Exception, match="already exists"), warehouse.update() as draft:
        draft.replace("one", spark.range(9))
        warehouse.publish({"one": spark.range(1)})
    assert warehouse.live()["one"].count() == 1


@pytest.mark.parametrize(
    ("second_line", "blocks"),
    [
        ({"invoice_date": "2011-02-10 11:00:00"}, False),
        ({"invoice_date": None}, False),
        ({"invoice_date": "2011-02-10 11:00:00.5"}, True),
        ({"customer_id": None}, True),
        ({"country": "France "}, True),
    ],
)
def test_only_inconsistent_invoices_block_load(spark, second_line, blocks):
    assert (
        invoices.summarize_invoices(create_lines_df(spark, {}, second_line))
        .select(invoices.blocks_load())
        .first()[0]
        is blocks
    )


def test_load_without_rules_keeps_incomplete_lines_and_reports_sign_violations(
    spark, warehouse, tmp_path
):
    incomplete = dict.fromkeys(
        ["stock_code", "line_total", "invoice_date", "customer_id", "country"]
    )
    sales = create_lines_df(
        spark, {"quantity": 0}, incomplete | {"invoice_no": "500002"}
    )
    assert load.load(
        sales, create_lines_df(spark, incomplete), warehouse, str(tmp_path / "reports")
    ).published
    expected_counts = {
        "customers": 1,
        "products": 1,
        "invoices": 2,
        "invoice_items": 2,
        "cancellation_items": 1,
    }
    assert {
        name: table.count() for name, table in warehouse.live().items()
    } == expected_counts
    assert (
        "item_quantity_positive,2,1"
        in (tmp_path / "reports" / "constraints.csv").read_text()
    )


def test_load_with_control_total_mismatch_is_not_published(
    spark, warehouse, tmp_path, monkeypatch
):
    mismatched_df = create_lines_df(
        spark, {"line_total": "5.01"}, schema=schemas.INVOICE_ITEMS
    )
    monkeypatch.setattr(modeling, "item_table", lambda sales: mismatched_df)
    with pytest.raises(
        ControlTotalMismatch, match="invoice_items_total is 5.01, not 5.00"
    ):
        load.load(
            create_lines_df(spark, {}),
            create_lines_df(spark),
            warehouse,
            str(tmp_path / "reports"),
        )
    assert not warehouse.live()


@pytest.mark.parametrize(
    ("builder", "change", "complaint"),
    [
        (
            "item_table",
            {"line_total": "999.00"},
            "invoice_items_total is 999.00, not 5.00",
        ),
        ("item_table", {"stock_code": "99999"}, "items_to_products on 1 rows"),
        (
            "cancellation_table",
            {"line_total": "-1.00"},
            "cancellation_items_total is -1.00, not 0.00",
        ),
    ],
)
def test_invalid_merge_is_not_published(
    spark, warehouse, tmp_path, monkeypatch, builder, change, complaint
):
    load_args = (warehouse, str(tmp_path / "reports"))
    original_builder = getattr(modeling, builder)
    load.load(
        create_lines_df(spark, {}, {"invoice_no": "500002"}),
        create_lines_df(spark),
        *load_args,
    )
    monkeypatch.setattr(
        modeling,
        builder,
        lambda staged: original_builder(create_lines_df(spark, change)),
    )
    with pytest.raises(ControlTotalMismatch, match=complaint):
        load.load(
            create_lines_df(spark, {}), create_lines_df(spark), *load_args, merge=True
        )
    assert warehouse.live().number == 1


def load_many_ranges(warehouse, reports_dir):
    """Load 40 single-product invoices with matching cancellations and initialize monthly revenue."""
    sales = [
        {"invoice_no": str(500001 + i), "stock_code": str(10001 + i)} for i in range(40)
    ]
    cancellations = [sale | {"invoice_no": f"C{sale['invoice_no']}"} for sale in sales]
    load.load(
        create_lines_df(warehouse.spark, *sales),
        create_lines_df(warehouse.spark, *cancellations),
        warehouse,
        reports_dir,
    )
    with warehouse.update() as draft:
        update.initialize_monthly_revenue(
            draft, draft["invoices"], draft["invoice_items"]
        )
    return draft


def test_small_merge_and_verification_skip_unaffected_key_ranges(
    spark, warehouse, tmp_path
):
    base_version = load_many_ranges(warehouse, str(tmp_path / "reports"))
    for name in (*schemas.STORAGE_KEYS, update.JOURNAL):
        _, *unaffected = sorted(
            base_version.tables[name]["folders"], key=lambda folder: folder["low"]
        )
        assert len(unaffected) > 3
        for part in (
            part
            for folder in unaffected
            for part in Path(warehouse.root, folder["path"]).glob("part-*")
        ):
            # Deliberately corrupt the file so that any attempt to read it fails.
            part.write_bytes(b"not a table")
    staged = create_lines_df(spark, {"line_total": "7.00"}), create_lines_df(
        spark, {"invoice_no": "C500001"}, {"invoice_no": "C500001"}
    )
    assert load.load(
        *staged, warehouse, str(tmp_path / "reports"), merge=True
    ).totals.passed
    live_version = warehouse.live()
    assert [
        live_version.row_count(name) for name in ("invoice_items", "cancellation_items")
    ] == [40, 41]
    assert_same_rows(live_version[update.MONTHLY_REVENUE], [("2011-02", 202, 40)])


def test_merge_that_drops_unrelated_key_range_is_not_published(
    spark, warehouse, tmp_path, monkeypatch
):
    base_version = load_many_ranges(warehouse, str(tmp_path / "reports"))
    original_upsert = DraftVersion.upsert

    def upsert_and_drop_last_range(draft, name, *args, **kwargs):
        original_upsert(draft, name, *args, **kwargs)
        if name == "invoices":
            folders = sorted(
                draft.tables[name]["folders"], key=lambda folder: folder["low"]
            )
            draft.tables[name] = draft.tables[name] | {"folders": folders[:-1]}

    monkeypatch.setattr(DraftVersion, "upsert", upsert_and_drop_last_range)
    with pytest.raises(ControlTotalMismatch, match="invoices_rows"):
        load.load(
            create_lines_df(spark, {}),
            create_lines_df(spark),
            warehouse,
            str(tmp_path / "reports"),
            merge=True,
        )
    assert warehouse.live().number == base_version.number


def test_appending_invoices_is_idempotent_and_preserves_item_ids(spark, warehouse):
    existing_df = create_lines_df(
        spark, {"invoice_no": "7"}, {}, {}, {"quantity": None}
    )
    staged_df = create_lines_df(
        spark, {"quantity": 9}, {"invoice_no": "1"}, {"invoice_no": "1", "quantity": 1}
    )
    with warehouse.update() as draft:
        assert item_ids.store_with_ids(draft, "invoice_items", existing_df) == 4
        assert [
            item_ids.append_new_invoices(draft, "invoice_items", staged_df)
            for _ in range(2)
        ] == [6, 6]
    expected = [
        (1, "500001", None),
        (2, "500001", 2),
        (3, "500001", 2),
        (4, "7", 2),
        (5, "1", 1),
        (6, "1", 2),
    ]
    assert_same_rows(
        draft["invoice_items"].select("item_id", "invoice_no", "quantity"), expected
    )
    with pytest.raises(ControlTotalMismatch):
        item_ids.get_validated_max_id(
            create_df(spark, "item_id long", [(1,), (None,), (3,)]), "invoice_items"
        )


def test_erased_customer_ids_are_purged_from_all_files(
    spark, warehouse, tmp_path, monkeypatch
):
    lapsed_id = 7001
    undated_id = 7002
    no_activity_id = 7003
    buyer_id = 1
    returner_id = 2
    before_cutoff = {"invoice_date": "2011-05-31 23:59:59"}
    at_cutoff = {"invoice_date": "2011-06-01 00:00:00"}
    null_date = {"customer_id": undated_id, "invoice_date": None}
    overrides = {
        "customers": [
            {"customer_id": customer_id}
            for customer_id in (lapsed_id, undated_id, no_activity_id, buyer_id)
        ],
        "invoices": [
            before_cutoff | {"customer_id": lapsed_id},
            at_cutoff,
            {"customer_id": returner_id},
            {"customer_id": None},
        ],
        "cancellation_items": [
            null_date,
            null_date,
            at_cutoff | {"customer_id": returner_id},
        ],
    }
    warehouse.publish(
        {
            n: create_lines_df(spark, *rows, schema=schemas.WAREHOUSE_TABLES[n])
            for n, rows in overrides.items()
        }
    )
    with monkeypatch.context() as patch, pytest.raises(
        ControlTotalMismatch, match="lapsed_ids_left"
    ):
        patch.setattr(erase, "_anonymised", lambda rows, active: rows)
        erase.erase_inactive_customers(
            warehouse, "2011-06-01", str(tmp_path / "reports")
        )

    expected_first_run = [
        ("cancellation_items", 0, 2),
        ("customers", 3, 0),
        ("invoices", 0, 1),
    ]
    for expected in (expected_first_run, [(name, 0, 0) for name in overrides]):
        report = erase.erase_inactive_customers(
            warehouse, "2011-06-01", str(tmp_path / "reports")
        ).findings
        assert_same_rows(
            report.select("table_name", "rows_deleted", "rows_changed"), expected
        )
    on_disk_df = spark.read.schema(schemas.CUSTOMERS).parquet(
        f"{warehouse.root}/tables", recursiveFileLookup=True
    )
    assert_same_rows(
        on_disk_df, [(buyer_id,)] * 2 + [(returner_id,)] * 2 + [(None,)] * 4
    )


def test_control_totals_detect_customer_dropped_by_inconsistent_invoice(
    spark, tmp_path
):
    create_lines_df(spark, {}, {"customer_id": 2}).write.parquet(
        str(tmp_path / "staged_lines.parquet")
    )
    create_lines_df(spark).write.parquet(str(tmp_path / "staged_cancellations.parquet"))
    assert_same_rows(
        load_verify(spark, str(tmp_path)).filter("NOT ok"),
        [("customers_rows", 1, 2, False)],
    )


def test_constraint_checks_report_violations_by_name(spark, tmp_path):
    overrides = {
        "products": [{}, {"is_product": None}],
        "customers": [{"customer_id": None}],
        "invoice_items": [{"quantity": 0}],
    }
    tables = {
        name: create_lines_df(spark, *overrides.get(name, [{}]), schema=schema)
        for name, schema in schemas.WAREHOUSE_TABLES.items()
    }
    violations = [
        failure.split()[0]
        for failure in load.check_constraints(tables, str(tmp_path)).failures
    ]
    assert violations == [
        "customers_key",
        "is_product_not_null",
        "item_quantity_positive",
        "products_key",
    ]
    assert load.check_foreign_keys(tables, str(tmp_path)).failures == [
        "invoices_to_customers on 1 rows"
    ]


def test_merge_is_idempotent_and_updates_monthly_revenue(spark, warehouse, odd_tables):
    stage_files = read_tables(spark, odd_tables, "staged_lines", "staged_cancellations")
    base_version = warehouse.publish(read_warehouse_tables(spark, odd_tables))
    with warehouse.update() as first_merge:
        update.initialize_monthly_revenue(
            first_merge, base_version["invoices"], base_version["invoice_items"]
        )
        update.merge_stage_files(first_merge, *stage_files)
    with warehouse.update() as second_merge:
        update.merge_stage_files(second_merge, *stage_files)
    for name in first_merge:
        assert_same_rows(second_merge[name], first_merge[name])
    assert {
        name: first_merge[name].schema for name in base_version
    } == schemas.WAREHOUSE_TABLES

    new_customers = modeling.build_customer_table(
        modeling.build_invoice_table(stage_files[0])
    )
    assert_same_rows(
        first_merge["customers"],
        base_version["customers"].union(new_customers).distinct(),
    )
    recomputed = reports.revenue_by_month(
        orders(first_merge["invoices"], first_merge["invoice_items"])
    )
    assert_same_rows(
        first_merge[update.MONTHLY_REVENUE],
        recomputed.select("month", F.zeroifnull("revenue"), "invoices"),
    )


def test_repair_restores_referential_integrity_without_losing_items(
    spark, warehouse, odd_tables, tmp_path
):
    base_version = warehouse.publish(read_warehouse_tables(spark, odd_tables))
    for _ in range(2):
        with warehouse.update() as draft:
            update.repair_references(draft)
    assert load.check_foreign_keys(draft, str(tmp_path)).passed
    assert_same_rows(
        draft["invoice_items"].union(draft[update.ORPHAN_ITEMS]),
        base_version["invoice_items"],
    )


def test_replacing_ledger_month_leaves_other_partitions_unchanged(
    spark, odd_tables, tmp_path
):
    def list_files_excluding(month):
        return {
            path
            for path in Path(tmp_path).glob("month=*/part-*")
            if month not in path.parent.name
        }

    entries = revenue.build_ledger_entries(
        *read_tables(
            spark,
            odd_tables,
            "invoices",
            "invoice_items",
            "cancellation_items",
            "products",
        )
    )
    ledger = MonthlyLedger(spark, str(tmp_path))
    ledger.write(entries)
    other_files = list_files_excluding("2011-11")
    sales = entries.filter("kind = 'sale'")
    ledger.replace_month(sales, "2011-11")
    assert_same_rows(ledger.read("2011-11"), sales.filter("month = '2011-11'"))
    ledger.replace_month(entries.limit(0), "2011-11")
    assert ledger.read("2011-11").isEmpty()
    assert list_files_excluding("2011-11") == other_files


def test_ledger_splits_large_partition_and_writes_small_partition_to_one_file(
    spark, tmp_path
):
    num_rows, row_id = 200_000, F.col("id")
    month = F.when(row_id % 1_000 == 0, "2011-02").otherwise("2011-11")
    entries = spark.range(num_rows, numPartitions=40).select(
        month.alias("month"), row_id.alias("quantity")
    )
    ledger = MonthlyLedger(spark, str(tmp_path), task_bytes=100_000)
    ledger.write(entries)
    files = (
        ledger.read()
        .select("month", F.input_file_name().alias("file"))
        .groupBy("month", "file")
        .count()
        .collect()
    )
    assert [row["count"] for row in files if row.month == "2011-02"] == [
        num_rows / 1_000
    ]
    assert max(row["count"] for row in files) <= num_rows / 10
    assert_same_rows(
        ledger.read().agg(F.count("*"), F.count_distinct("quantity")),
        [(num_rows, num_rows)],
    )
