"""Reports without an exact SQL statement, checked against brute-force
computations over the same fact, or against their stated bounds."""

from __future__ import annotations

import numpy as np
import pytest

from parcelstar.operators import quality as Q
from parcelstar.operators.model import Star
from parcelstar.plans import reports


@pytest.fixture(scope="module")
def star(spark, sf01, tmp_path_factory):
    return Star.from_source(spark, sf01, staging_dir=str(tmp_path_factory.mktemp("staging")))


@pytest.fixture(scope="module")
def fact_pd(star):
    return star.fact.toPandas()


def test_approx_distinct_customers_within_5_percent(star, fact_pd):
    exact = fact_pd.groupby("order_year_month")["customer_id"].nunique()
    for r in reports.approx_distinct_customers_by_month(star.fact).collect():
        assert abs(r.approx_customers - exact[r.order_year_month]) <= 0.05 * exact[r.order_year_month]


def test_approx_delay_quantiles_rank_bounds(star, fact_pd):
    late = fact_pd[fact_pd.is_late == 1]
    for r in reports.approx_delay_quantiles_by_carrier(star.fact).collect():
        d = late[late.carrier_id == r.carrier_id].delay_days.to_numpy()
        assert r.late_orders == len(d)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in set(d)
            assert (d <= v).sum() >= (q - 0.01) * len(d)
            assert (d < v).sum() <= (q + 0.01) * len(d)


def test_delay_histogram_matches_numpy(star, fact_pd):
    d = fact_pd[fact_pd.is_late == 1].delay_days.to_numpy(dtype=float)
    counts, edges = np.histogram(d, bins=30, range=(d.min(), d.max()))
    got = reports.delay_histogram(star.fact).collect()
    assert [r.order_count for r in got] == counts.tolist()
    assert got[0].bin_start == pytest.approx(edges[0]) and got[-1].bin_end == pytest.approx(edges[-1])


def test_heatmap_brute_force(star, fact_pd):
    wh = star.dim_warehouse.toPandas()
    f = fact_pd.merge(wh[["warehouse_id", "warehouse_name"]], on="warehouse_id")
    per = f.groupby(["warehouse_id", "warehouse_name", "order_year_month"]).is_late.mean().mul(100).reset_index()
    months = sorted(f.order_year_month.unique())[-12:]
    per = per[per.order_year_month.isin(months)]
    want = per.groupby(["warehouse_name", "order_year_month"]).is_late.mean()
    names = sorted(per.warehouse_name.unique())
    got = {(r.warehouse_name, r.order_year_month): r.late_rate
           for r in reports.warehouse_month_heatmap(star.fact, star.dim_warehouse).collect()}
    assert set(got) == {(n, m) for n in names for m in months}
    for k, v in got.items():
        if k in want.index:
            assert v == pytest.approx(round(want[k], 1), abs=0.051)
        else:
            assert v is None


def test_describe_numeric_matches_pandas(star, fact_pd):
    got = {r.variable: r for r in Q.describe_numeric(star.fact).collect()}
    for col in Q.NUMERIC_PROFILE:
        s = fact_pd[col].dropna().astype(float)
        r = got[col]
        assert r["count"] == len(s)
        assert r.mean == pytest.approx(round(s.mean(), 2), abs=0.011)
        assert r.std == pytest.approx(round(s.std(), 2), abs=0.011)
        assert r.p50 == pytest.approx(round(s.quantile(0.5), 2), abs=0.011)
        assert (r.min, r.max) == (round(s.min(), 2), round(s.max(), 2))


def test_geo_drilldown_levels_sum_to_total(star):
    rows = reports.geo_drilldown(star.fact).collect()
    total = [r.total_orders for r in rows if r.level == 0]
    assert len(total) == 1
    for level in (1, 2, 3):
        assert sum(r.total_orders for r in rows if r.level == level) == total[0]


def test_grades_follow_bands(spark, star):
    rows = reports.grade_kpis(star.fact).collect()
    assert len(rows) == 5 * star.fact.select("carrier_id").distinct().count()
    for r in rows:
        if r.kpi == "late_rate_pct":
            want = "poor" if r.value > 25 else "acceptable" if r.value > 15 else "good" if r.value >= 5 else "excellent"
            assert r.grade == want


def test_quality_and_profile(spark, star, fact_pd):
    rep = {r.column: r for r in Q.quality_report(star.raw.order_headers, star.clean_orders, "orders").collect()}
    raw = star.raw.order_headers.toPandas()
    assert rep["order_id"].missing_before == raw.order_id.isna().sum()
    assert rep["record_no"].missing_after is None
    assert rep["carrier_id"].missing_after == 0
    assert rep["order_status"].n_unique == raw.order_status.nunique()
    prof = {r.column: r for r in Q.profile_columns(star.analytics).collect()}
    assert "main_product_id" in prof and "order_id" not in prof
    assert prof["main_product_id"].n_null == fact_pd.main_product_id.isna().sum()


def test_missing_and_duplicates(spark, star):
    raw = star.raw.order_headers
    pdf = raw.toPandas()
    miss = {r.column: r.missing_count for r in Q.missing_summary(raw).collect()}
    assert miss == {c: int(n) for c, n in pdf.isna().sum().items() if n > 0}
    dup = Q.duplicate_summary({"order_headers": raw}, {"order_headers": ["order_id"]}).collect()
    by = {r.subset: r.duplicates for r in dup}
    assert by["key"] == len(pdf) - pdf.order_id.nunique(dropna=False)
    assert by["all"] == int(pdf.astype(str).duplicated().sum())


def test_rejected_rows_complement_clean_orders(spark, star):
    rejected = Q.rejected_order_rows(star.raw.order_headers).toPandas()
    raw = star.raw.order_headers.toPandas()
    kept = len(star.clean_orders.collect())
    records = raw.record_no.nunique()
    dropped = rejected[rejected.reason != "repeated_copy"]
    assert records - len(dropped) == kept
    assert (rejected[rejected.reason == "repeated_copy"].copies > 1).all()
