"""Tests for model accuracy on held-out data and for data leakage."""

import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, create_lines_df
from tillbook import schemas
from tillbook.models.anomalies import rank_anomalies
from tillbook.models.pricing import (
    PriceModel,
    build_hashed_vocabulary,
    predict_out_of_fold_prices,
)
from tillbook.models.recommendations import recommend
from tillbook.models.segments import RFM_FEATURES, Segmentation
from tillbook.queries import customers, predictions
from tillbook.sources.tables import read_tables

SEPTEMBER = datetime(2011, 9, 1)
OCTOBER = datetime(2011, 10, 1)
PEAK = datetime(2011, 11, 7)


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_sales(data_dir, goods_only=False):
    joined = table(data_dir, "invoice_items").merge(table(data_dir, "invoices"))
    return (
        joined.merge(table(data_dir, "products").query("is_product == 1"))
        if goods_only
        else joined
    )


def write_snapshot_as_of(cutoffs, data_dir, output_dir):
    """Copy the tables to `output_dir`, filtering each dated table to rows before its cutoff."""
    for name in ("invoice_items", "products"):
        shutil.copyfile(
            Path(data_dir) / f"{name}.parquet", output_dir / f"{name}.parquet"
        )
    for name, cutoff in cutoffs.items():
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet").filter(
                pc.field("invoice_date") < cutoff
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_are_compact(spark, large_tables):
    result = (
        customers.customer_segments(spark, large_tables)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    customer_sales = read_sales(large_tables).groupby("customer_id")
    last_order_dates = customer_sales.invoice_date.max().dt.normalize()
    assert (
        result.recency_days.tolist()
        == (last_order_dates.max() - last_order_dates).dt.days.tolist()
    )
    assert result.orders.tolist() == customer_sales.invoice_no.nunique().tolist()
    assert (
        result.revenue.tolist()
        == customer_sales.line_total.sum().astype(float).tolist()
    )

    log_features = np.log1p(result[list(RFM_FEATURES)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert (
        distances[range(len(result)), result.segment].sum()
        <= 0.33 * (scaled_features**2).to_numpy().sum()
    )


def test_saved_segmentation_assigns_new_customers(spark, tmp_path):
    schema = "recency_days int, orders long, revenue double"
    path = str(tmp_path / "segments.json")
    Segmentation.learn(
        create_df(
            spark, schema, [(300, 1, -5.0), (200, 1, 8.0), (1, 1, 9e3), (2, 1, 8e3)]
        ),
        segments=2,
    ).save(spark, path)
    assigned_df = Segmentation.load(spark, path).assign(
        create_df(spark, schema, [(250, 7, 3.0), (0, 7, 1e5)])
    )
    assert [row.segment for row in assigned_df.collect()] == [0, 1]


def test_repeat_purchase_model_meets_auc_threshold(spark, large_tables):
    result = predictions.repeat_purchase_model(spark, large_tables).toPandas()
    assert roc_auc(result.probability, result.ordered_again) >= 0.72


def test_repeat_purchase_model_does_not_leak_future_data(spark, odd_tables, tmp_path):
    result = predictions.repeat_purchase_model(spark, odd_tables)
    invoices = table(odd_tables, "invoices")
    reordered = set(
        invoices[
            invoices.invoice_date.between(SEPTEMBER, "2011-11-30", inclusive="left")
        ].customer_id
    )
    prior_orders = (
        invoices[invoices.invoice_date < SEPTEMBER].groupby("customer_id").size()
    )
    assert_same_rows(
        result.drop("probability"),
        [
            (customer, count, customer in reordered)
            for customer, count in prior_orders.items()
        ],
    )
    snapshot = write_snapshot_as_of(
        {"invoices": SEPTEMBER, "cancellation_items": SEPTEMBER}, odd_tables, tmp_path
    )
    assert_same_rows(
        predictions.repeat_purchase_model(spark, snapshot).drop("ordered_again"),
        result.drop("ordered_again"),
        1e-6,
    )


def test_cancellation_risk_model_meets_auc_and_calibration_thresholds(
    spark, large_tables
):
    result = predictions.cancellation_risk_model(spark, large_tables).toPandas()
    assert roc_auc(result.risk, result.cancelled) >= 0.72
    assert 0.6 <= result.risk.mean() / result.cancelled.mean() <= 1.5


def test_cancellation_risk_model_does_not_leak_future_cancellations(
    spark, odd_tables, tmp_path
):
    result = predictions.cancellation_risk_model(spark, odd_tables)
    sales = (
        read_sales(odd_tables)
        .dropna(subset="customer_id")
        .query("'2011-09-01' <= invoice_date < '2011-11-01'")
    )
    joined = sales.merge(
        table(odd_tables, "cancellation_items"),
        "left",
        ["customer_id", "stock_code"],
        suffixes=("", "_back"),
    )
    in_window = (joined.invoice_date_back - joined.invoice_date).between(
        pd.Timedelta(0), pd.Timedelta(hours=720)
    )
    labels = in_window.groupby([joined.invoice_no, joined.stock_code]).any()
    assert_same_rows(
        result.drop("risk"), [(*key, cancelled) for key, cancelled in labels.items()]
    )
    snapshot = write_snapshot_as_of(
        {"invoices": datetime(2011, 11, 1), "cancellation_items": SEPTEMBER},
        odd_tables,
        tmp_path,
    )
    assert_same_rows(
        predictions.cancellation_risk_model(spark, snapshot).drop("cancelled"),
        result.drop("cancelled"),
        1e-6,
    )


def test_demand_forecast_beats_naive_baselines(spark, large_tables):
    result = predictions.weekly_demand_forecast(spark, large_tables).toPandas()
    sales = read_sales(large_tables, goods_only=True).query("quantity > 0")
    weekly_units = sales.groupby(
        ["stock_code", (sales.invoice_date - PEAK).dt.days // 7]
    ).quantity.sum()
    week_offsets = (pd.to_datetime(result.week_start) - PEAK).dt.days // 7
    assert len(result) == 4 * sales[sales.invoice_date < PEAK].stock_code.nunique()
    assert (
        result.actual_units.tolist()
        == weekly_units.reindex(
            zip(result.stock_code, week_offsets, strict=True), fill_value=0
        ).tolist()
    )

    def rmsle(forecast):
        return np.sqrt(
            np.mean((np.log1p(forecast) - np.log1p(result.actual_units)) ** 2)
        )

    last_week_units = (
        weekly_units.xs(-1, level=1).reindex(result.stock_code, fill_value=0).to_numpy()
    )
    assert rmsle(result.forecast_units) <= 0.87 * min(rmsle(0), rmsle(last_week_units))


def test_demand_forecast_does_not_leak_future_data(spark, odd_tables, tmp_path):
    snapshot = write_snapshot_as_of({"invoices": PEAK}, odd_tables, tmp_path)
    assert_same_rows(
        *(
            predictions.weekly_demand_forecast(spark, path).drop("actual_units")
            for path in (snapshot, odd_tables)
        ),
        1e-6,
    )


@pytest.mark.parametrize(
    ("tables", "lead"), [("small_tables", 0), ("large_tables", 1.5)]
)
def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, request, tables, lead
):
    data_dir = request.getfixturevalue(tables)
    sales = read_sales(data_dir, goods_only=True).dropna(subset="customer_id")
    history, holdout = (
        sales[period].groupby("customer_id").stock_code.agg(set)
        for period in (sales.invoice_date < OCTOBER, sales.invoice_date >= OCTOBER)
    )
    buyer_counts = history.explode().value_counts()
    popular_codes = sorted(
        buyer_counts.index, key=lambda code: (-buyer_counts[code], code)
    )[20:]
    recommendations = {}
    for customer, rank, code in sorted(
        predictions.product_recommendations(spark, data_dir).collect()
    ):
        recommendations.setdefault(customer, []).append(code)
        assert rank == len(recommendations[customer])
    hits = baseline_hits = 0
    for customer, purchased in history.items():
        candidates = [code for code in popular_codes if code not in purchased]
        codes = recommendations.pop(customer, [])
        assert (
            len(codes)
            == len(set(codes).intersection(candidates))
            == min(10, len(candidates))
        )
        hits += len(holdout.get(customer, set()).intersection(codes))
        baseline_hits += len(holdout.get(customer, set()).intersection(candidates[:10]))
    assert not recommendations
    assert hits > lead * baseline_hits


def test_price_model_predicts_median_price_from_description(spark, medium_tables):
    result = (
        predictions.price_from_description(spark, medium_tables)
        .toPandas()
        .set_index("stock_code")
        .sort_index()
    )
    items = table(medium_tables, "invoice_items").merge(
        table(medium_tables, "products").dropna().query("is_product == 1")
    )
    medians = (
        items.astype({"unit_price": float})
        .query("unit_price > 0")
        .groupby("stock_code")
        .unit_price.median()
    )
    assert result.median_price.to_dict() == pytest.approx(medians.to_dict())
    assert np.mean(
        np.log(result.predicted_price / result.median_price) ** 2
    ) <= 0.3 * np.var(np.log(result.median_price))


def test_out_of_fold_price_prediction_does_not_leak_target(spark, small_tables):
    products, items = read_tables(spark, small_tables, "products", "invoice_items")
    code, _, predicted = predict_out_of_fold_prices(products, items).first()
    price = F.when(F.col("stock_code") == code, 9_999).otherwise(F.col("unit_price"))
    result = predict_out_of_fold_prices(
        products, items.withColumn("unit_price", price)
    ).where(F.col("stock_code") == code)
    assert_same_rows(result, [(code, 9_999, predicted)], 1e-6)


def test_injected_anomaly_ranks_first_and_invalid_invoices_are_excluded(
    spark, medium_tables
):
    invoices, items, products = read_tables(
        spark, medium_tables, "invoices", "invoice_items", "products"
    )
    code = table(medium_tables, "invoice_items").stock_code.mode()[0]
    injected_rows = [
        {
            "invoice_no": "planted",
            "stock_code": code,
            "quantity": 1,
            "unit_price": "999",
            "line_total": "999",
        },
        {"invoice_no": "broken", "stock_code": code, "quantity": 0},
    ]
    ranked = (
        rank_anomalies(
            invoices.union(
                create_lines_df(spark, *injected_rows, schema=schemas.INVOICES)
            ),
            items.union(
                create_lines_df(spark, *injected_rows, schema=schemas.INVOICE_ITEMS)
            ),
            products,
        )
        .toPandas()
        .sort_values("anomaly_rank")
    )
    assert ranked.iloc[0][["invoice_no", "main_reason"]].tolist() == [
        "planted",
        "overpriced",
    ]
    assert "broken" not in set(ranked.invoice_no)
    assert ranked.anomaly_rank.tolist() == list(range(1, len(ranked) + 1))
    assert ranked.anomaly_score.is_monotonic_decreasing


def test_rare_token_affects_predicted_price(spark):
    rows = [(f"ITEM W{i % 600} W{i % 599}", 2.0) for i in range(1_800)] + [
        ("ITEM GILDED", 200.0)
    ] * 2
    train_df = create_df(spark, "description string, median_price double", rows)
    model = PriceModel.learn(train_df, build_hashed_vocabulary(train_df))
    plain, gilded = model.predict(
        create_df(spark, "description string", [("item",), ("gilded item",)])
    ).collect()
    assert gilded.predicted_price > 2 * plain.predicted_price


def test_price_model_feature_count_is_bounded_by_vocabulary_size(spark):
    rows = [(f"ITEM W{i}", 2.0 + i % 3) for i in range(300)]
    train_df = create_df(spark, "description string, median_price double", rows)
    model = PriceModel.learn(train_df, build_hashed_vocabulary(train_df))
    assert 290 <= model.regression.numFeatures <= 301
    unseen = [("",), (None,), ("?!",), ("UNSEEN",), ("UNSEEN",)]
    base_price = float(np.exp(model.regression.intercept))
    assert_same_rows(
        model.predict(create_df(spark, "description string", unseen)),
        [(*row, base_price) for row in unseen],
    )


def test_recommendations_include_all_strongly_associated_products(spark):
    bundle = [f"K{i:02d}" for i in range(31)]
    filler = [f"F{i:02d}" for i in range(30)]
    orders = (
        [(1, bundle)] * 5
        + [(2, bundle[:1])]
        + [(buyer, [code]) for buyer in (3, 4, 5) for code in filler]
    )
    invoices = create_lines_df(
        spark,
        *[
            {"invoice_no": str(i), "customer_id": buyer}
            for i, (buyer, _) in enumerate(orders)
        ],
    )
    items = [
        {"invoice_no": str(i), "stock_code": code}
        for i, (_, codes) in enumerate(orders)
        for code in codes
    ]
    products = create_lines_df(
        spark,
        *[{"stock_code": code} for code in bundle + filler],
        schema=schemas.PRODUCTS,
    )
    tables = (
        invoices.select(schemas.INVOICES.names),
        create_lines_df(spark, *items),
        products,
    )
    result = recommend(*tables, places=30, best_sellers=0)
    assert (
        sorted(row.stock_code for row in result.where("customer_id = 2").collect())
        == bundle[1:]
    )
