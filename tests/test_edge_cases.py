"""Hand-built edge cases for the demand, feature, replenishment and report operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import forecast_frame, raw_frame, raw_row, sales_frame, series
from shelfcast.operators import accuracy, demand, features, ordering, quality, reports
from shelfcast.sources.sales import rejected_sales

D = dt.date.fromisoformat


def test_recent_sales_counts_31_dates(spark):
    rows = [raw_row("2025-03-31", 1), raw_row("2025-03-01", 2), raw_row("2025-02-28", 3)]
    got = demand.recent_sales(sales_frame(spark, rows)).select("sale_date").collect()
    assert sorted(r.sale_date for r in got) == [D("2025-03-01"), D("2025-03-31")]


def test_velocity_ties_share_a_rank_and_skip(spark):
    rows = [raw_row("2025-03-31", 10, product="P1"), raw_row("2025-03-31", 10, product="P2"),
            raw_row("2025-03-31", 5, product="P3"), raw_row("2025-03-31", None, product="P4")]
    got = {r.product_id: r.demand_rank for r in demand.product_velocity(sales_frame(spark, rows)).collect()}
    assert got == {"P1": 1, "P2": 1, "P3": 3, "P4": 4}


def test_anomalies_use_partial_windows_and_strict_bounds(spark):
    rows = []
    for i, second in enumerate([21, 20, 4, 3]):
        rows += series("2025-01-01", [10, second], product=f"P{i}")
    rows += series("2025-01-01", [0, 0, 1], product="PZ")
    daily = demand.daily_demand(sales_frame(spark, rows))
    got = sorted((r.product_id, float(r.total_units)) for r in demand.demand_anomalies(daily).collect())
    assert got == [("P0", 21.0), ("P3", 3.0), ("PZ", 1.0)]


def test_rolling_features_need_full_windows(spark):
    daily = demand.daily_demand(sales_frame(spark, series("2025-01-01", list(range(1, 16)))))
    f = {r.sale_date: r for r in features.feature_table(daily).collect()}
    last = f[D("2025-01-15")]
    assert (last.lag_7, last.lag_14, last.roll_7_mean, last.roll_14_mean) == (8.0, 1.0, 11.0, 7.5)
    complete = features.complete_rows(features.feature_table(daily)).collect()
    assert [r.sale_date for r in complete] == [D("2025-01-15")]


def test_lags_count_rows_not_days(spark):
    values = list(range(1, 10))
    rows = series("2025-01-01", values)
    rows = [r for r in rows if r[0] != D("2025-01-03")]  # one missing date
    daily = demand.daily_demand(sales_frame(spark, rows))
    got = {r.sale_date: r.lag_7 for r in features.lag_features(daily).collect()}
    assert got[D("2025-01-09")] == 1.0  # 7 rows back, 8 days back


def test_sunday_calendar_features(spark):
    daily = demand.daily_demand(sales_frame(spark, [raw_row("2024-01-07", 1)]))
    r = features.feature_table(daily).first()
    assert (r.dow, r.month, r.is_weekend) == (6, 1, 1)
    assert demand.weekly_demand(sales_frame(spark, [raw_row("2024-01-07", 1)])).first().week_start == D("2024-01-01")


def test_min_history_boundary_and_holdout(spark):
    rows = series("2024-01-01", [1 + (i % 5) for i in range(73)], product="SHORT")
    rows += series("2024-01-01", [1 + (i % 5) for i in range(74)], product="LONG")
    daily = demand.daily_demand(sales_frame(spark, rows))
    split = features.holdout_split(features.min_history(features.complete_rows(features.feature_table(daily))))
    counts = {(r.product_id, r.is_holdout): r["count"] for r in split.groupBy("product_id", "is_holdout").count().collect()}
    assert counts == {("LONG", True): 14, ("LONG", False): 46}


def test_one_product_two_names_gives_two_daily_rows(spark):
    rows = [raw_row("2025-01-01", 1, name="Curd"), raw_row("2025-01-01", 2, name="curd")]
    assert demand.daily_demand(sales_frame(spark, rows)).count() == 2


def test_null_category_and_all_null_units(spark):
    rows = [raw_row("2025-01-01", None, category=None), raw_row("2025-01-01", None, category=None)]
    got = demand.daily_demand(sales_frame(spark, rows)).collect()
    assert len(got) == 1 and got[0].category is None and got[0].total_units is None


def test_validation_reasons(spark):
    rows = [raw_row("2025-01-01", 1, store=None), raw_row("2025-01-01", 1, store="S0000001XYZ"),
            raw_row("2025-01-01", 1, product="P1", promo=2), raw_row("2025-01-01", 1)]
    got = sorted(r.reason for r in rejected_sales(raw_frame(spark, rows)).collect())
    assert got == ["flag_invalid", "store_id_null", "store_id_too_long"]
    assert sales_frame(spark, rows).count() == 1


def test_stockout_rows_count_each_row(spark):
    rows = [raw_row("2025-01-01", 1, stockout=1, product="P1"), raw_row("2025-01-01", 1, stockout=1, product="P2")]
    acc = spark.createDataFrame([], "store_id string, product_id string, mae double, avg_daily_units double, mae_pct double")
    r = reports.kpi_summary(sales_frame(spark, rows), acc).first()
    assert r.stockout_rows == 2 and r.avg_mae_pct is None


def _fc(spark, values, start="2026-01-01", store="S1", product="P1"):
    d0 = D(start)
    issued = dt.datetime(2025, 12, 31, 6, tzinfo=dt.timezone.utc)
    return forecast_frame(spark, [(1, issued, store, product, "N", "C", d0 + dt.timedelta(days=i), v)
                                  for i, v in enumerate(values)])


def test_accuracy_with_all_zero_actuals_is_finite(spark):
    rows = series("2024-01-01", [0] * 80)
    daily = demand.daily_demand(sales_frame(spark, rows))
    split = features.holdout_split(features.min_history(features.complete_rows(features.feature_table(daily))))
    r = accuracy.forecast_accuracy(split).first()
    assert (r.mae, r.avg_daily_units, r.mae_pct) == (0.0, 0.0, 0.0)


def test_revenue_check_finds_list_price_rows(spark):
    rows = [raw_row("2025-01-01", 3, price="10.00", revenue="33.00"), raw_row("2025-01-01", 3, price="10.00")]
    got = quality.revenue_check(sales_frame(spark, rows)).collect()
    assert len(got) == 1 and got[0].expected_revenue == Decimal("30.00")


def test_name_conflicts_compare_exactly(spark):
    rows = [raw_row("2025-01-01", 1, name=n) for n in ["Curd", "curd", "Curd ", None]]
    r = quality.name_conflicts(sales_frame(spark, rows)).first()
    assert r.name_count == 3 and r.names == sorted(["Curd", "curd", "Curd "])


def test_calendar_grid_against_brute_force(spark):
    rows = [raw_row(d, u) for d, u in [("2025-01-01", 1), ("2025-01-04", 2), ("2025-01-04", None), ("2025-01-06", None)]]
    rows += [raw_row("2025-01-02", 5, product="P2")]
    got = sorted((r.product_id, r.sale_date, r.total_units, r.filled)
                 for r in demand.calendar_grid(demand.daily_demand(sales_frame(spark, rows))).collect())
    want = [("P100001", D("2025-01-01"), Decimal("1.00"), False), ("P100001", D("2025-01-02"), Decimal("0.00"), True),
            ("P100001", D("2025-01-03"), Decimal("0.00"), True), ("P100001", D("2025-01-04"), Decimal("2.00"), False),
            ("P100001", D("2025-01-05"), Decimal("0.00"), True), ("P100001", D("2025-01-06"), None, False),
            ("P2", D("2025-01-02"), Decimal("5.00"), False)]
    assert got == want


def test_positions_are_consecutive_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    got = ordering.with_position(df, [F.col("k").desc()]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 5001))
    assert [r.k for r in got] == list(range(4999, -1, -1))


def test_ranks_with_ties_match_sql_rank_across_partitions(spark):
    # Many ties, NULLs among them, spread over several range partitions.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 11 == 0, None).otherwise((F.col("id") * 31) % 97).alias("k")
    ).repartition(16)
    order = [F.col("k").desc_nulls_last()]
    got = sorted((r.k is None, -(r.k or 0), r.rank) for r in ordering.with_position(df, order, "rank", ties=True).collect())
    values = sorted((k is None, -(k or 0)) for k in (r.k for r in df.collect()))
    want = []
    for i, v in enumerate(values):
        want.append((*v, want[-1][2] if want and want[-1][:2] == v else i + 1))
    assert got == want


def test_current_forecast_latest_run_replaces_whole_series(spark):
    t1 = dt.datetime(2025, 1, 6, 6, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2025, 1, 13, 6, tzinfo=dt.timezone.utc)
    rows = [(1, t1, "S1", "P1", "N", "C", D("2025-01-06") + dt.timedelta(days=i), 1.0) for i in range(14)]
    rows += [(2, t2, "S1", "P1", "N", "C", D("2025-01-13") + dt.timedelta(days=i), 2.0) for i in range(3)] * 2
    from shelfcast.operators.forecast_feed import current_forecast
    got = current_forecast(forecast_frame(spark, rows)).collect()
    assert sorted(r.forecast_date for r in got) == [D("2025-01-13"), D("2025-01-14"), D("2025-01-15")]
    assert {r.run_id for r in got} == {2}


def test_store_version_applies_from_its_first_day(spark):
    from shelfcast.operators import store_history
    from shelfcast.sources.master import STORE_DIRECTORY_SCHEMA

    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    version = ("S1", D("2024-01-01"), "One", "North", "Town", "Super", D("2020-01-01"), None, at)
    moved = ("S1", D("2024-03-01"), "One", "South", "Town", "Super", D("2020-01-01"), None, at)
    directory = spark.createDataFrame([version, version, moved], STORE_DIRECTORY_SCHEMA)
    rows = [raw_row(day, 1, store=store) for day, store in
            [("2023-12-31", "S1"), ("2024-01-01", "S1"), ("2024-02-29", "S1"), ("2024-03-01", "S1"),
             ("2024-03-01", "S1"), ("2024-03-05", "S2"), ("2024-03-05", "S1 ")]]
    got = store_history.store_directory_as_of(sales_frame(spark, rows), directory).collect()
    regions = {(r.store_id, str(r.sale_date)): (r.region, r.sales_rows) for r in got}
    assert regions == {
        ("S1", "2023-12-31"): (None, 1),
        ("S1", "2024-01-01"): ("North", 1),
        ("S1", "2024-02-29"): ("North", 1),
        ("S1", "2024-03-01"): ("South", 2),
        ("S2", "2024-03-05"): (None, 1),
        ("S1 ", "2024-03-05"): (None, 1),
    }


def test_promotion_uplift_compares_each_series_with_its_own_baseline(spark):
    from shelfcast.operators import promotions

    rows = (series("2025-01-01", [10, 10], product="P1") + [raw_row("2025-01-03", 15, product="P1", promo=1)]
            + series("2025-01-01", [100, 100], product="P2") + [raw_row("2025-01-03", 150, product="P2", promo=1)]
            # Only promotion days: no baseline, so not counted.
            + [raw_row("2025-01-01", 40, product="P3", promo=1)])
    got = promotions.promotion_uplift(demand.daily_demand(sales_frame(spark, rows))).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.category, r.promo_days, r.mean_promo_units, r.mean_baseline_units) == ("Dairy", 2, 82.5, 55.0)
    assert abs(r.uplift_pct - 50.0) < 1e-9


def test_weekly_forecast_bias_is_signed(spark):
    from shelfcast.operators import forecast_feed

    at = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)
    feed = forecast_frame(spark, [
        (1, at, "S0000001", "P100001", "Curd", "Dairy", D("2025-03-03"), 12.0),
        (1, at, "S0000001", "P100001", "Curd", "Dairy", D("2025-03-03"), 12.0),
        (1, at, "S0000001", "P100001", "Curd", "Dairy", D("2025-03-04"), 6.0),
        (1, at, "S0000001", "P100001", "Curd", "Dairy", D("2025-03-05"), 50.0),
    ])
    sales = sales_frame(spark, [raw_row("2025-03-03", 10), raw_row("2025-03-04", 10)])
    got = forecast_feed.weekly_forecast_bias(feed, sales).collect()
    assert [(r.week_start, r.rows, r.bias, r.mean_actual) for r in got] == [(D("2025-03-03"), 2, -1.0, 10.0)]


def test_series_lifecycle_tells_closed_and_delisted_days_from_zero_sales(spark):
    from shelfcast.operators import lifecycle
    from shelfcast.sources.master import PRODUCT_CATALOG_SCHEMA, STORE_DIRECTORY_SCHEMA

    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    directory = spark.createDataFrame([
        ("S1", D("2020-01-01"), "One", "North", "Town", "Super", D("2020-01-01"), None, at),
        # The closure is recorded as a new version; the store reopens under a later one.
        ("S1", D("2024-01-03"), "One", "North", "Town", "Super", D("2020-01-01"), D("2024-01-03"), at),
        ("S1", D("2024-01-05"), "One", "North", "Town", "Super", D("2024-01-05"), None, at),
    ], STORE_DIRECTORY_SCHEMA)
    catalog = spark.createDataFrame([
        ("P1", "Curd", "Dairy", "each", "1", Decimal("1.00"), D("2020-01-01"), None, at),
        ("P2", "Milk", "Dairy", "each", "1", Decimal("1.00"), D("2020-01-01"), D("2024-01-02"), at),
    ], PRODUCT_CATALOG_SCHEMA)
    rows = [raw_row(d, 1, store="S1", product=p) for p in ("P1", "P2", "P9") for d in ("2024-01-01", "2024-01-07")]
    daily = demand.daily_demand(sales_frame(spark, rows))
    got = {(r.product_id, r.sale_date.day): r.day_kind
           for r in lifecycle.series_lifecycle(daily, directory, catalog).collect()}
    assert got[("P1", 1)] == "sold" and got[("P1", 7)] == "sold"
    assert [got[("P1", d)] for d in range(2, 7)] == ["no_sales", "store_closed", "store_closed", "no_sales", "no_sales"]
    assert [got[("P2", d)] for d in range(2, 7)] == ["not_listed", "store_closed", "store_closed", "not_listed", "not_listed"]
    # A closed store decides the day even for a product the catalog does not know.
    assert [got[("P9", d)] for d in range(2, 7)] == ["unknown", "store_closed", "store_closed", "unknown", "unknown"]


def test_stockout_loss_is_the_shortfall_below_recent_non_stockout_level(spark):
    from shelfcast.operators import stockouts

    rows = (series("2025-01-01", [10, 20], product="P1")
            + [raw_row("2025-01-03", 4, product="P1", stockout=1),    # level 15: loses 11
               raw_row("2025-01-04", 30, product="P1", stockout=1),   # level 15: loses nothing
               raw_row("2025-01-01", 5, product="P2", stockout=1)])   # no earlier row: not rated
    daily = demand.daily_demand(sales_frame(spark, rows))
    got = {r.product_id: r for r in stockouts.stockout_lost_sales(daily).collect()}
    assert set(got) == {"P1", "P2"}
    p1, p2 = got["P1"], got["P2"]
    assert (p1.stockout_days, p1.rated_days, p1.units_sold, p1.expected_units, p1.lost_units) == (
        2, 2, Decimal("34.00"), 30.0, 11.0)
    assert (p2.stockout_days, p2.rated_days, p2.units_sold, p2.lost_units) == (1, 0, None, None)


def test_store_moving_region_mid_week_counts_in_both(spark):
    from shelfcast.operators import store_history
    from shelfcast.sources.master import STORE_DIRECTORY_SCHEMA

    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    directory = spark.createDataFrame([
        ("S1", D("2024-01-01"), "One", "North", "Town", "Super", D("2020-01-01"), None, at),
        ("S1", D("2024-03-06"), "One", "South", "Town", "Super", D("2020-01-01"), None, at),  # a Wednesday
        ("S2", D("2024-01-01"), "Two", "South", "Town", "Super", D("2020-01-01"), None, at),
    ], STORE_DIRECTORY_SCHEMA)
    rows = ([raw_row(d, 2, store="S1") for d in ("2024-03-04", "2024-03-05", "2024-03-06", "2024-03-10")]
            + [raw_row("2024-03-05", 5, store="S2")])
    got = {(r.region, str(r.week_start)): (r.stores, r.units)
           for r in store_history.region_weekly_demand(sales_frame(spark, rows), directory).collect()}
    assert got == {("North", "2024-03-04"): (1, Decimal("4.00")), ("South", "2024-03-04"): (2, Decimal("9.00"))}


def test_positions_are_exact_on_large_tables_with_more_columns(spark):
    n = 400_000
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("more"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = ordering.with_position(df, [F.col("k")])
        assert rows.where("position != k + 1").count() == 0 and rows.count() == n
        tied = df.withColumn("k", F.floor(F.col("k") / 1000))
        ranked = ordering.with_position(tied, [F.col("k").desc()], "rank", ties=True)
        assert ranked.where(F.col("rank") != (n / 1000 - 1 - F.col("k")) * 1000 + 1).count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_calendar_grid_keeps_its_types_and_reads_sales_once(spark):
    daily = demand.daily_demand(sales_frame(spark, series("2025-01-01", [1, 2])))
    grid = demand.calendar_grid(daily)
    assert dict(grid.dtypes) == {"store_id": "string", "product_id": "string", "sale_date": "date",
                                 "total_units": "decimal(20,2)", "filled": "boolean"}
    plan = grid._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and plan.count("LogicalRDD") + plan.count("LocalRelation") == 1
