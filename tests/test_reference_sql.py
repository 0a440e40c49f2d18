"""Every job with a fixed answer agrees with its reference SQL on the sf0.01 tables."""
import pytest

from kestrel.plans import pickups, pickups_sql, retail, retail_sql, vectors, vectors_sql
from tests.compare import duck, rows_of_spark, rows_of_sql

CASES = [
    (retail.popularity_report, retail_sql.POPULARITY_REPORT),
    (retail.filter_purchases, retail_sql.FILTER_PURCHASES),
    (retail.filter_country, retail_sql.FILTER_COUNTRY),
    (retail.transaction_counts, retail_sql.TRANSACTION_COUNTS),
    (retail.product_customer_pairs, retail_sql.PRODUCT_CUSTOMER_PAIRS),
    (retail.product_popularity, retail_sql.PRODUCT_POPULARITY),
    (retail.top_products, retail_sql.TOP_PRODUCTS),
    (retail.products_by_id, retail_sql.PRODUCTS_BY_ID),
    (retail.popularity_by_country, retail_sql.POPULARITY_BY_COUNTRY),
    (retail.top_products_per_country, retail_sql.TOP_PRODUCTS_PER_COUNTRY),
    (retail.customer_breadth, retail_sql.CUSTOMER_BREADTH),
    (retail.monthly_popularity, retail_sql.MONTHLY_POPULARITY),
    (retail.popularity_with_descriptions, retail_sql.POPULARITY_WITH_DESCRIPTIONS),
    (retail.products_bought_together, retail_sql.PRODUCTS_BOUGHT_TOGETHER),
    (retail.unknown_products, retail_sql.UNKNOWN_PRODUCTS),
    (retail.invoice_line_quality, retail_sql.INVOICE_LINE_QUALITY),
    (retail.dedupe_invoice_lines, retail_sql.DEDUPE_INVOICE_LINES),
    (retail.upsert_invoice_lines, retail_sql.UPSERT_INVOICE_LINES),
    (retail.current_popularity, retail_sql.CURRENT_POPULARITY),
    (retail.daily_pair_merge, retail_sql.DAILY_PAIR_MERGE),
    (retail.ingest_retail_feed, retail_sql.INGEST_RETAIL_FEED),
    (retail.retail_feed_rejects, retail_sql.RETAIL_FEED_REJECTS),
    (retail.popularity_report_from_feed, retail_sql.POPULARITY_REPORT_FROM_FEED),
    (pickups.clean_pickup_points, pickups_sql.CLEAN_PICKUP_POINTS),
    (pickups.pickup_points_quality, pickups_sql.PICKUP_POINTS_QUALITY),
    (pickups.nearest_center, pickups_sql.NEAREST_CENTER),
    (pickups.uncovered_points, pickups_sql.UNCOVERED_POINTS),
    (pickups.kcenter_objective, pickups_sql.KCENTER_OBJECTIVE),
    (pickups.kcenter_objective_drop_ties, pickups_sql.KCENTER_OBJECTIVE_DROP_TIES),
    (vectors.vector_points_quality, vectors_sql.VECTOR_POINTS_QUALITY),
    (vectors.bucket_points, vectors_sql.BUCKET_POINTS),
    (vectors.collapse_duplicate_points, vectors_sql.COLLAPSE_DUPLICATE_POINTS),
    (vectors.euclidean_distance, vectors_sql.EUCLIDEAN_DISTANCE),
    (vectors.initial_radius, vectors_sql.INITIAL_RADIUS),
    (vectors.pairwise_distances_within_radius, vectors_sql.PAIRWISE_DISTANCES_WITHIN_RADIUS),
    (vectors.ball_weights, vectors_sql.BALL_WEIGHTS),
    (vectors.heaviest_ball, vectors_sql.HEAVIEST_BALL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    got = job(spark, data_dir)
    expected = rows_of_sql(duck(data_dir), sql)
    assert len(got.columns) == len(expected[0]) if expected else True
    assert rows_of_spark(got) == expected
