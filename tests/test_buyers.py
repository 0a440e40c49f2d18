"""Customer jobs and station sites against their SQL or a plain-Python version."""
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kestrel.operators import retail as retail_operators
from kestrel.plans import buyers, buyers_sql, pickups, retail
from tests.compare import duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("job,sql", [(buyers.customer_retention, buyers_sql.CUSTOMER_RETENTION),
                                     (buyers.popularity_restatements, buyers_sql.POPULARITY_RESTATEMENTS)])
def test_matches_reference_sql(spark, data_dir, job, sql):
    expected = rows_of_sql(duck(data_dir), sql)
    assert rows_of_spark(job(spark, data_dir)) == expected and expected


def test_recommendations(spark, data_dir):
    owned = defaultdict(set)
    for r in retail.product_customer_pairs(spark, data_dir).collect():
        owned[r.customer_id].add(r.product_id)
    partners = defaultdict(list)
    for r in retail.products_bought_together(spark, data_dir).collect():
        partners[r.product_id].append((r.partner_id, r.similarity))
    expected = []
    for customer, products in owned.items():
        scores = Counter()
        for product in products:
            for partner, similarity in partners[product]:
                scores[partner] += similarity
        ranked = sorted((-round(s, 9), p) for p, s in scores.items() if p not in products)[:5]
        expected += [(customer, i + 1, p, -s) for i, (s, p) in enumerate(ranked)]
    got = sorted(tuple(r) for r in buyers.recommend_products(spark, data_dir).collect())
    assert [r[:3] for r in got] == [r[:3] for r in sorted(expected)]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in sorted(expected)], abs=2e-9)


def test_products_are_counted_as_numbers(spark, capsys):
    """Numbers stand in for product ids, and ties still go to the smaller id as text."""
    bought = {1: ["9", "10", "a", "B"], 2: ["9", "10", "a", "B"], 3: ["9"]}
    pairs = spark.createDataFrame([(p, c) for c, products in bought.items() for p in products], "product_id string, customer_id long")
    found = retail_operators.bought_together(pairs, 2)
    rows = sorted((r.product_id, r.position, r.partner_id, r.n_shared) for r in found.collect())
    assert rows == [("10", 1, "B", 2), ("10", 2, "a", 2), ("9", 1, "10", 2), ("9", 2, "B", 2),
                    ("B", 1, "10", 2), ("B", 2, "a", 2), ("a", 1, "10", 2), ("a", 2, "B", 2)]
    found.explain()
    assert re.search(r"keys=\[a#\d+L, b#\d+L\]", capsys.readouterr().out)


def test_station_sites(spark, data_dir, tmp_path):
    points = sorted((r.point_id, r.lat, r.lon) for r in pickups.clean_pickup_points(spark, data_dir).collect())
    at = np.array([p[1:] for p in points])
    near = lambda x: np.sqrt((at[:, 0] - x[0]) ** 2 + (at[:, 1] - x[1]) ** 2) <= 0.02
    served = np.logical_or.reduce([near(c) for c in pickups.REFERENCE_CENTERS])
    rows = pickups.new_station_sites(spark, data_dir, target=str(tmp_path)).orderBy("position").collect()
    assert spark.read.parquet(f"{tmp_path}/served").first().n_served == served.sum()
    places, which = np.unique(at, axis=0, return_inverse=True)
    for row in rows:
        gains = np.array([(near(x) & ~served).sum() for x in places])[which]
        best = int(np.argmax(gains))
        served |= near(at[best])
        assert tuple(row) == (row.position, *points[best], gains[best], served.sum())
    assert len(rows) == 5 or served.all()


def test_forecasts(spark, data_dir, tmp_path):
    """Errors are those of the rows, and rows after a month do not change its forecasts."""
    rows = buyers.popularity_forecast(spark, data_dir, target=str(tmp_path / "all")).collect()
    monthly = {(r.month, r.product_id): r.popularity for r in retail.monthly_popularity(spark, data_dir).collect()}
    months = sorted({m for m, _ in monthly})
    assert {r.month for r in rows} == {*months[3:], "2031-01"} and all(r.forecast >= 0 for r in rows)
    assert {(r.month, r.product_id) for r in rows} == {
        (m, p) for m in {r.month for r in rows} for p in {p for seen, p in monthly if seen < m}}
    assert all(r.popularity == (monthly.get((r.month, r.product_id), 0) if r.month in months else None) for r in rows)
    error = spark.read.parquet(f"{tmp_path}/all/errors").first()
    assert error.forecast_error == pytest.approx(sum(abs(r.forecast - r.popularity) for r in rows if r.popularity is not None))
    assert error.forecast_error < 0.98 * error.repeated_error

    lines = spark.read.parquet(f"{data_dir}/invoice_lines.parquet").where("invoice_ts < '2030-08-01'")
    lines.write.parquet(f"{tmp_path}/early/invoice_lines.parquet")
    early = buyers.popularity_forecast(spark, str(tmp_path / "early")).collect()
    later = {(r.month, r.product_id): r.forecast for r in rows}
    assert {r.month for r in early} == {"2030-04", "2030-05", "2030-06", "2030-07", "2030-08"}
    assert all(r.forecast == pytest.approx(later[r.month, r.product_id]) for r in early)
