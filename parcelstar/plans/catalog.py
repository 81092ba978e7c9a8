"""Every report and job as a function of ``(spark, source_dir)``.

``source_dir`` holds the six raw tables (``order_headers``, ``order_lines``,
``customers``, ``products``, ``carriers``, ``warehouses``) as Parquet.  Each
function cleans and models them (see :class:`parcelstar.operators.model.Star`)
and returns the report as a DataFrame.  Cleaning needs statistics over all
orders, so it writes the deduplicated orders and runs a few small jobs when
the report is requested; the rest runs when its rows are read.  Functions
that stand for a job (cleaning, modelling, publishing, export, streaming)
write their outputs under a fresh folder of the shared checkpoint root and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.operators import measures as M
from parcelstar.operators import quality as Q
from parcelstar.operators.model import Star
from parcelstar.plans import analysis, history, jobs, kpis, outlook, planning, reports, views
from parcelstar.session import new_run_dir
from parcelstar.sources.tables import RawTables, table_path
from parcelstar.streaming import intake


def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_source(spark, source_dir, staging_dir=new_run_dir(spark, "staging"))


def _written(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Write ``df`` under a fresh run folder and return it read back."""
    path = new_run_dir(spark, job)
    jobs.write_parquet(df, path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# Cleaning and modelling
# --------------------------------------------------------------------------

def clean_orders(spark, source_dir):
    """Clean order headers (written with their quality report)."""
    return jobs.write_clean_orders(RawTables(spark, source_dir), new_run_dir(spark, "clean_orders"))


def clean_order_lines(spark, source_dir):
    """Clean, repriced order lines of clean orders (written)."""
    raw = RawTables(spark, source_dir)
    dest = new_run_dir(spark, "clean_order_lines")
    orders = jobs.write_clean_orders(raw, dest)
    return jobs.write_clean_lines(raw, orders, dest)


def orders_quality_report(spark, source_dir):
    """Missing values before and after cleaning per raw order column."""
    dest = new_run_dir(spark, "orders_quality_report")
    jobs.write_clean_orders(RawTables(spark, source_dir), dest)
    return spark.read.parquet(f"{dest}/orders_quality_report")


def rejected_order_rows(spark, source_dir):
    """Raw order records that cleaning drops, with the reason (written)."""
    return _written(spark, "rejected_order_rows", Q.rejected_order_rows(RawTables(spark, source_dir).order_headers))


def build_dim_date(spark, source_dir):
    return _written(spark, "dim_date", _star(spark, source_dir).dim_date)


def build_dim_customer(spark, source_dir):
    return _written(spark, "dim_customer", _star(spark, source_dir).dim_customer)


def build_dim_product(spark, source_dir):
    return _written(spark, "dim_product", _star(spark, source_dir).dim_product)


def build_dim_carrier(spark, source_dir):
    return _written(spark, "dim_carrier", _star(spark, source_dir).dim_carrier)


def build_dim_warehouse(spark, source_dir):
    return _written(spark, "dim_warehouse", _star(spark, source_dir).dim_warehouse)


def rollup_order_lines(spark, source_dir):
    from parcelstar.operators.model import rollup_order_lines as rollup
    return rollup(_star(spark, source_dir).clean_order_lines)


def build_fact_orders(spark, source_dir):
    return _written(spark, "fact_orders", _star(spark, source_dir).fact)


def build_analytics_dataset(spark, source_dir):
    return _written(spark, "analytics", _star(spark, source_dir).store_fact().analytics)


def build_star_schema(spark, source_dir):
    """Clean, then model from the written clean tables; row counts."""
    raw = RawTables(spark, source_dir)
    clean_dir = new_run_dir(spark, "clean")
    jobs.run_cleaning(raw, clean_dir)
    return jobs.build_star_schema(jobs.read_clean(spark, clean_dir, raw), new_run_dir(spark, "star"))


def load_star(spark, source_dir):
    """Publish the star schema and register it and the views by name."""
    return jobs.publish_star(_star(spark, source_dir), new_run_dir(spark, "published"))


def export_kpis(spark, source_dir):
    return jobs.export_kpis(_star(spark, source_dir), new_run_dir(spark, "kpis"))


def run_order_analytics(spark, source_dir):
    return jobs.run_order_analytics(spark, source_dir, new_run_dir(spark, "run"))


# --------------------------------------------------------------------------
# Streaming
# --------------------------------------------------------------------------

def _stream(spark, source_dir, job, start, read):
    root = new_run_dir(spark, job)
    query = start(intake.read_order_stream(spark, table_path(source_dir, "order_headers")),
                  f"{root}/table", f"{root}/checkpoint")
    intake.run_to_completion(query)
    return read(spark, f"{root}/table")


def stream_order_intake(spark, source_dir):
    return _stream(spark, source_dir, "stream_order_intake", intake.start_order_intake, intake.read_order_intake)


def stream_carrier_late_counts(spark, source_dir):
    return _stream(spark, source_dir, "stream_carrier_late_counts", intake.start_carrier_late_counts,
                   intake.read_carrier_late_counts)


def stream_overdue_orders(spark, source_dir):
    """Undelivered orders past their promised date at the end of 2024."""
    return _stream(spark, source_dir, "stream_overdue_orders", intake.start_overdue_orders,
                   lambda s, target: intake.read_overdue_orders(s, target, as_of="2024-12-31"))


def stream_hourly_intake(spark, source_dir):
    return _stream(spark, source_dir, "stream_hourly_intake", intake.start_hourly_intake, intake.read_hourly_intake)


# --------------------------------------------------------------------------
# KPI tables and views
# --------------------------------------------------------------------------

def kpi_global(spark, source_dir):
    return kpis.kpi_global(_star(spark, source_dir).fact)


def kpi_by_carrier(spark, source_dir):
    s = _star(spark, source_dir)
    return kpis.kpi_by_carrier(s.fact, s.dim_carrier)


def kpi_by_warehouse(spark, source_dir):
    s = _star(spark, source_dir)
    return kpis.kpi_by_warehouse(s.fact, s.dim_warehouse)


def kpi_by_region(spark, source_dir):
    return kpis.kpi_by_region(_star(spark, source_dir).fact)


def kpi_monthly_trends(spark, source_dir):
    return kpis.kpi_monthly_trends(_star(spark, source_dir).fact)


def kpi_by_priority(spark, source_dir):
    return kpis.kpi_by_priority(_star(spark, source_dir).fact)


def kpi_by_category(spark, source_dir):
    star = _star(spark, source_dir)
    return kpis.kpi_by_category(star.fact, star.dim_product)


def top_worst_carriers(spark, source_dir):
    s = _star(spark, source_dir)
    return kpis.top_worst_carriers(kpis.kpi_by_carrier(s.fact, s.dim_carrier))


def _view(name):
    def run(spark, source_dir):
        return views.views(_star(spark, source_dir))[name]
    run.__name__ = name
    run.__doc__ = f"The {name} view."
    return run


v_kpi_global = _view("v_kpi_global")
v_kpi_by_carrier = _view("v_kpi_by_carrier")
v_kpi_by_warehouse = _view("v_kpi_by_warehouse")
v_kpi_by_region = _view("v_kpi_by_region")
v_kpi_monthly = _view("v_kpi_monthly")
v_kpi_by_priority = _view("v_kpi_by_priority")
v_delay_distribution = _view("v_delay_distribution")
v_order_detail = _view("v_order_detail")


# --------------------------------------------------------------------------
# Analysis queries
# --------------------------------------------------------------------------

def monthly_overview(spark, source_dir):
    return analysis.monthly_overview(_star(spark, source_dir).fact)


def status_breakdown(spark, source_dir):
    return analysis.status_breakdown(_star(spark, source_dir).fact)


def most_delayed_orders(spark, source_dir):
    return analysis.most_delayed_orders(_star(spark, source_dir).fact, n=20)


def rolling_late_rate(spark, source_dir):
    return analysis.rolling_late_rate(_star(spark, source_dir).fact)


def quarterly_delays(spark, source_dir):
    return analysis.quarterly_delays(_star(spark, source_dir).fact)


def late_orders_by_priority(spark, source_dir):
    return analysis.late_orders_by_priority(_star(spark, source_dir).fact)


def best_carriers(spark, source_dir):
    s = _star(spark, source_dir)
    return analysis.best_carriers(s.fact, s.dim_carrier, n=3)


def worst_carriers(spark, source_dir):
    s = _star(spark, source_dir)
    return analysis.worst_carriers(s.fact, s.dim_carrier, n=3)


def carrier_cost_efficiency(spark, source_dir):
    s = _star(spark, source_dir)
    return analysis.carrier_cost_efficiency(s.fact, s.dim_carrier)


def carrier_service_matrix(spark, source_dir):
    s = _star(spark, source_dir)
    return analysis.carrier_service_matrix(s.fact, s.dim_carrier)


def worst_warehouses(spark, source_dir):
    s = _star(spark, source_dir)
    return analysis.worst_warehouses(s.fact, s.dim_warehouse, min_orders=100)


def warehouse_monthly_load(spark, source_dir):
    s = _star(spark, source_dir)
    return analysis.warehouse_monthly_load(s.fact, s.dim_warehouse)


def region_comparison(spark, source_dir):
    return analysis.region_comparison(_star(spark, source_dir).fact)


def slowest_countries(spark, source_dir):
    return analysis.slowest_countries(_star(spark, source_dir).fact, min_orders=50, n=15)


def shipping_ratio_by_region(spark, source_dir):
    return analysis.shipping_ratio_by_region(_star(spark, source_dir).fact)


def monthly_revenue_vs_shipping(spark, source_dir):
    return analysis.monthly_revenue_vs_shipping(_star(spark, source_dir).fact)


def revenue_at_risk(spark, source_dir):
    return analysis.revenue_at_risk(_star(spark, source_dir).fact)


# --------------------------------------------------------------------------
# Measures, slicers and time intelligence
# --------------------------------------------------------------------------

def slice_orders(spark, source_dir):
    """The fact rows of Critical orders shipped from Europe in 2023."""
    rows = M.slice_orders(_star(spark, source_dir),
                          {"region": ["Europe"], "priority_level": ["Critical"], "order_year": [2023]})
    return rows.select("order_id", "order_date", "region", "priority_level", "order_value", "is_late")


def measure_by(spark, source_dir):
    """Late rate, volume and revenue by carrier type and the quarter of
    the actual delivery date, for Europe."""
    return M.measure_by(_star(spark, source_dir), ["total_orders", "late_rate_pct", "total_revenue"],
                        by=["carrier_type", "year_quarter"], filters={"region": ["Europe"]}, date_role="actual")


def dashboard_measures(spark, source_dir):
    return M.dashboard_measures(_star(spark, source_dir))


def carrier_late_rate_vs_avg(spark, source_dir):
    return M.carrier_late_rate_vs_avg(_star(spark, source_dir))


def carrier_rank_by_late_rate(spark, source_dir):
    return M.carrier_rank_by_late_rate(_star(spark, source_dir))


def warehouse_rank_by_volume(spark, source_dir):
    return M.warehouse_rank_by_volume(_star(spark, source_dir))


def orders_mom_growth(spark, source_dir):
    return M.orders_mom_growth(_star(spark, source_dir).fact)


def revenue_yoy_growth(spark, source_dir):
    return M.revenue_yoy_growth(_star(spark, source_dir).fact)


def year_to_date(spark, source_dir):
    return M.year_to_date(_star(spark, source_dir).fact)


def late_rate_3m_pooled(spark, source_dir):
    return M.late_rate_3m_pooled(_star(spark, source_dir).fact)


def late_rate_status(spark, source_dir):
    s = _star(spark, source_dir)
    return M.late_rate_alerts(s.fact, s.dim_carrier)


def delay_alerts(spark, source_dir):
    return M.delay_alerts(_star(spark, source_dir).fact)


def carrier_summary(spark, source_dir):
    s = _star(spark, source_dir)
    return reports.carrier_summary(s.fact, s.dim_carrier)


def revenue_formatted(spark, source_dir):
    return reports.revenue_by_region_formatted(_star(spark, source_dir).fact)


# --------------------------------------------------------------------------
# Dashboard and notebook datasets, findings
# --------------------------------------------------------------------------

def executive_summary(spark, source_dir):
    s = _star(spark, source_dir)
    return reports.executive_summary(s.fact, s.dim_carrier)


def value_counts(spark, source_dir):
    return reports.value_counts(_star(spark, source_dir).fact)


def monthly_late_trend(spark, source_dir):
    return reports.monthly_late_trend(_star(spark, source_dir).fact)


def carrier_quadrants(spark, source_dir):
    s = _star(spark, source_dir)
    return reports.carrier_quadrants(s.fact, s.dim_carrier, center="median")


def delay_histogram(spark, source_dir):
    return reports.delay_histogram(_star(spark, source_dir).fact, bins=30)


def warehouse_month_heatmap(spark, source_dir):
    s = _star(spark, source_dir)
    return reports.warehouse_month_heatmap(s.fact, s.dim_warehouse, last_n=12)


def warehouse_seasonal_heatmap(spark, source_dir):
    s = _star(spark, source_dir)
    return reports.warehouse_seasonal_heatmap(s.fact, s.dim_warehouse)


def region_priority_mix(spark, source_dir):
    return reports.region_priority_mix(_star(spark, source_dir).fact)


def country_late_rates(spark, source_dir):
    return reports.country_late_rates(_star(spark, source_dir).fact)


def carrier_monthly_late_rate(spark, source_dir):
    s = _star(spark, source_dir)
    return reports.carrier_monthly_late_rate(s.fact, s.dim_carrier, carriers=["CAR001", "CAR003", "CAR006"])


def warehouse_scorecard(spark, source_dir):
    s = _star(spark, source_dir)
    return reports.warehouse_scorecard(s.fact, s.dim_warehouse)


def order_drillthrough(spark, source_dir):
    """Critical orders of the carrier named Tidewell Shipping."""
    return reports.order_drillthrough(_star(spark, source_dir),
                                      {"carrier_name": ["Tidewell Shipping"], "priority_level": ["Critical"]})


def geo_drilldown(spark, source_dir):
    return reports.geo_drilldown(_star(spark, source_dir).fact)


def grade_kpis(spark, source_dir):
    return reports.grade_kpis(_star(spark, source_dir).fact)


def late_concentration(spark, source_dir):
    return reports.late_concentration(_star(spark, source_dir).fact, by="carrier_id")


def late_rate_gap(spark, source_dir):
    s = _star(spark, source_dir)
    return reports.late_rate_gap(s.fact, s.dim_carrier, by="service_level")


def cost_ratio_by_value_band(spark, source_dir):
    return reports.cost_ratio_by_value_band(_star(spark, source_dir).fact, edges=[100])


def monthly_worst_warehouses(spark, source_dir):
    return reports.monthly_worst_warehouses(_star(spark, source_dir).fact, n=5)


def warehouse_carrier_late_matrix(spark, source_dir):
    s = _star(spark, source_dir)
    return reports.warehouse_carrier_late_matrix(s.fact, s.dim_warehouse, s.dim_carrier)


def kpi_by_customer_segment(spark, source_dir):
    s = _star(spark, source_dir)
    return reports.kpi_by_customer_segment(s.fact, s.dim_customer)


def product_delivery_performance(spark, source_dir):
    s = _star(spark, source_dir)
    return reports.product_delivery_performance(s.clean_order_lines, s.fact)


def lead_time_percentiles_by_carrier(spark, source_dir):
    return reports.lead_time_percentiles_by_carrier(_star(spark, source_dir).fact)


def carrier_monthly_scorecard(spark, source_dir):
    return reports.carrier_monthly_scorecard(_star(spark, source_dir).fact)


def late_rate_by_weekday(spark, source_dir):
    return reports.late_rate_by_weekday(_star(spark, source_dir).fact)


def orders_without_lines(spark, source_dir):
    s = _star(spark, source_dir)
    return reports.orders_without_lines(s.clean_orders, s.clean_order_lines, s.raw.order_lines)


def approx_distinct_customers_by_month(spark, source_dir):
    return reports.approx_distinct_customers_by_month(_star(spark, source_dir).fact)


def approx_delay_quantiles_by_carrier(spark, source_dir):
    return reports.approx_delay_quantiles_by_carrier(_star(spark, source_dir).fact)


# --------------------------------------------------------------------------
# Planning
# --------------------------------------------------------------------------

def region_growth_by_year(spark, source_dir):
    return planning.region_growth_by_year(_star(spark, source_dir).fact)


def daily_warehouse_backlog(spark, source_dir):
    return planning.daily_warehouse_backlog(_star(spark, source_dir).fact)


def warehouse_late_anomalies(spark, source_dir):
    return planning.warehouse_late_anomalies(_star(spark, source_dir).fact)


def carrier_choice_by_route(spark, source_dir):
    s = _star(spark, source_dir)
    return planning.carrier_choice_by_route(s.fact, s.dim_customer, s.dim_carrier)


def delay_drivers(spark, source_dir):
    return planning.delay_drivers(_star(spark, source_dir).analytics)


def reorder_after_delay(spark, source_dir):
    s = _star(spark, source_dir)
    return planning.reorder_after_delay(s.fact, s.dim_customer)


def dashboard_saved_views(spark, source_dir):
    s = _star(spark, source_dir)
    return planning.dashboard_saved_views(s.fact, s.dim_carrier, s.dim_warehouse)


def customer_late_streaks(spark, source_dir):
    return planning.customer_late_streaks(_star(spark, source_dir).fact)


def shipping_cost_by_product(spark, source_dir):
    star = _star(spark, source_dir)
    return planning.shipping_cost_by_product(star.clean_order_lines, star.clean_orders, star.dim_product)


def warehouse_order_forecast(spark, source_dir):
    """Orders per warehouse in the second half of 2024, foretold from those before."""
    return outlook.warehouse_order_forecast(_star(spark, source_dir).store_fact().fact, cutoff="2024-07-01")


def late_risk_scores(spark, source_dir):
    """The risk of each order of 2024, learned from deliveries before."""
    fact, model = _star(spark, source_dir).store_fact().fact, f"{new_run_dir(spark, 'late_risk')}/model"
    outlook.learn_late_risk(fact, "2024-01-01", model)
    return outlook.late_risk_scores(fact, "2024-01-01", model)


def recommended_actions_impact(spark, source_dir):
    star = _star(spark, source_dir).store_fact()
    return outlook.recommended_actions_impact(star.fact, star.dim_carrier)


def refresh_star(spark, source_dir):
    """Publish the records extracted up to the middle of 2024, then apply the
    later ones."""
    raw, root = RawTables(spark, source_dir), new_run_dir(spark, "refresh_star")
    later = F.coalesce(F.col("extracted_at") >= F.lit("2024-07-01T00:00:00Z").cast("timestamp"), F.lit(True))
    jobs.apply_extract(raw, raw.order_headers.where(~later), f"{root}/star", f"{root}/staging-1")
    return jobs.apply_extract(raw, raw.order_headers.where(later), f"{root}/star", f"{root}/staging-2")


def order_version_history(spark, source_dir):
    """The history of all exported order records, loaded up to the end of
    2023 first and then with the later extract."""
    headers, dest = RawTables(spark, source_dir).order_headers, new_run_dir(spark, "order_version_history")
    later = F.coalesce(F.col("extracted_at") >= F.lit("2024-01-01").cast("timestamp"), F.lit(False))
    for extract in (headers.where(~later), headers.where(later)):
        history.load_order_history(extract, dest)
    return history.order_version_history(spark, dest)


# --------------------------------------------------------------------------
# Profiling and data quality
# --------------------------------------------------------------------------

def missing_summary(spark, source_dir):
    return Q.missing_summary(RawTables(spark, source_dir).order_headers)


def duplicate_summary(spark, source_dir):
    raw = RawTables(spark, source_dir)
    return Q.duplicate_summary(
        {"order_headers": raw.order_headers, "order_lines": raw.order_lines, "customers": raw.customers},
        {"order_headers": ["order_id"], "order_lines": ["order_line_id"], "customers": ["customer_id"]})


def profile_columns(spark, source_dir):
    return Q.profile_columns(_written(spark, "analytics", _star(spark, source_dir).store_fact().analytics))


def describe_numeric(spark, source_dir):
    return Q.describe_numeric(_star(spark, source_dir).store_fact().fact)


def check_contract(spark, source_dir):
    """Declared against present columns of the six raw tables as stored."""
    names = ("order_headers", "order_lines", "customers", "products", "carriers", "warehouses")
    return Q.check_contract(spark, {n: spark.read.parquet(table_path(source_dir, n)) for n in names})


def inject_defects(spark, source_dir):
    """The order records with further missing values, cost outliers and
    repeated records, to try the cleaning on."""
    return Q.inject_defects(RawTables(spark, source_dir).order_headers, key="record_no",
                            null_cols=["actual_delivery_date", "shipping_cost", "carrier_id"], outlier_col="shipping_cost")


def check_constraints(spark, source_dir):
    star = _star(spark, source_dir).store_fact()
    return Q.check_constraints({name: star.table(name) for name in Q.PRIMARY_KEYS})


__all__ = [n for n in dir() if not n.startswith("_") and n not in (
    "DataFrame", "SparkSession", "F", "M", "Q", "Star", "analysis", "jobs", "kpis", "planning", "reports", "views",
    "new_run_dir", "RawTables", "table_path", "intake", "annotations")]
