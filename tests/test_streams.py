"""Windowed streams over made-up deliveries: every run ends where a batch count of the delivered rows does."""
import datetime as dt
import random
from collections import defaultdict

from kestrel.streaming import coreset_stream, jobs

START = dt.datetime(2030, 1, 1)


def deliver(spark, rows, schema, folder, i):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/b{i:03d}")


def test_hourly_purchases_survive_restarts(spark, tmp_path):
    rng, lines = random.Random(1), []
    for _ in range(1500):
        bought = START + dt.timedelta(minutes=rng.randint(0, 6 * 1440))
        late = rng.choice([5, 60, 600, 1400, 1500, 3000])
        lines.append((bought, bought + dt.timedelta(minutes=late), rng.choice([-1, 0, 1, 2]), rng.choice([None, 1, 2, 3])))
    lines.sort(key=lambda r: r[1])
    schema = "invoice_ts timestamp, loaded_at timestamp, quantity int, customer_id long"
    source, seen, stored = str(tmp_path / "in"), [], {}
    for i, part in enumerate([lines[:500], [], lines[500:900], lines[900:]]):
        if part:
            deliver(spark, part, schema, source, i)
        seen += part
        expected = defaultdict(list)
        for bought, loaded, quantity, customer in seen:
            hour = bought.replace(minute=0)
            if quantity > 0 and loaded < hour + dt.timedelta(hours=25):
                expected[hour].append(customer)
        run = lambda complete: {r[0]: (r[1], r[2]) for r in jobs.run_hourly_purchases(
            spark, f"{source}/b*/*.parquet", spark.createDataFrame([], schema).schema, str(tmp_path / "work"),
            complete=complete).collect()}
        assert run(True) == {h: (len(c), len(set(c) - {None})) for h, c in expected.items()}
        final = run(False)
        assert stored.items() <= final.items() and len(final) < len(expected)
        stored = final
    assert len(stored) > 50


def test_pickups_count_each_reading_once(spark, tmp_path):
    rng, records = random.Random(2), []
    for i in range(800):
        at = START + dt.timedelta(minutes=rng.randint(0, 1440))
        place = rng.choice([None, 1.0])
        for late in sorted(rng.sample([1, 20, 59, 80, 200], rng.choice([1, 1, 2]))):
            records.append((i, at, place, 2.0, at + dt.timedelta(minutes=late)))
    records.sort(key=lambda r: r[4])
    schema = "point_id long, pickup_ts timestamp, lat double, lon double, received_at timestamp"
    for i in range(2):
        deliver(spark, records[:500] if i == 0 else records[500:], schema, str(tmp_path / "in"), i)
        seen, expected = set(), defaultdict(lambda: [0, 0])
        for point, at, lat, _, received in records[:500] if i == 0 else records:
            quarter = at.replace(minute=at.minute // 15 * 15)
            if point not in seen and received < quarter + dt.timedelta(minutes=75):
                expected[quarter][0] += 1
                expected[quarter][1] += lat is not None
            seen.add(point)
        found = jobs.run_pickup_counts(spark, f"{tmp_path}/in/b*/*.parquet", spark.createDataFrame([], schema).schema,
                                       str(tmp_path / "work"))
        assert {r[0]: [r[1], r[2]] for r in found.collect()} == expected


def test_hotspots_hold_for_every_reading(spark, tmp_path):
    """Re-sent readings count once, also across batches, and the radius holds for all but z."""
    rng, records = random.Random(3), []
    for i in range(600):
        spot = rng.choice([(0, 0), (5, 1), (9, 9)])
        records.append((i, START, rng.choice([None] + [spot[0] + rng.random()] * 20), spot[1] + rng.random(),
                        START + dt.timedelta(minutes=i)))
    records += [(*r[:2], 50.0, 50.0, r[4] + dt.timedelta(days=1)) for r in records[::7]]
    schema = "point_id long, pickup_ts timestamp, lat double, lon double, received_at timestamp"
    places = {r[0]: r[2:4] for r in reversed(records) if r[2] is not None and r[2] < 50}
    for i, part in enumerate([records[:300], records[300:]]):
        deliver(spark, part, schema, str(tmp_path / "in"), i)
        run = lambda: sorted(coreset_stream.run_streaming_coreset(
            spark, f"{tmp_path}/in/b*/*.parquet", spark.createDataFrame([], schema).schema, str(tmp_path / "work"),
            k=3, z=5, n_buckets=2).collect())
        rows = run()
    assert rows == run()
    assert [r["rank"] for r in rows] == [0, 1, 2] and {r.n_points for r in rows} == {len(places)}
    assert all(places[r.point_id] == (r.lat, r.lon) for r in rows)
    far = sorted((min(((x - r.lat) ** 2 + (y - r.lon) ** 2) ** 0.5 for r in rows) for x, y in places.values()),
                 reverse=True)
    assert far[5] <= rows[0].radius < 3


def test_pickups_far_from_last_months_hotspots_raise_one_alert(spark, tmp_path):
    """Made-up pickups of four months; February has no hotspots, and March's have no cost."""
    rng, records = random.Random(5), []
    for i in range(400):
        at = START + dt.timedelta(days=rng.randint(0, 150), minutes=rng.randint(0, 1439))
        place = rng.choice([None, rng.uniform(0, 9)]), rng.uniform(0, 9)
        records += [(i, at, *place, at + dt.timedelta(minutes=late)) for late in rng.choice([[1], [1, 4000]])]
    records.sort(key=lambda r: r[4])
    spots = {"2030-01": ([(1.0, 1.0), (7.0, 7.0)], 3.0), "2030-03": ([(5.0, 5.0)], None), "2030-04": ([(2.0, 8.0)], 4.0)}
    hotspots = spark.createDataFrame([(m, i, i, list(p), cost) for m, (places, cost) in spots.items() for i, p in enumerate(places)],
                                     "month string, rank int, point_id long, coords array<double>, objective double")
    schema = "point_id long, pickup_ts timestamp, lat double, lon double, received_at timestamp"
    for i, part in enumerate([records[:250], records[250:]]):
        deliver(spark, part, schema, str(tmp_path / "in"), i)
        expected = {}
        for point, at, lat, lon, _ in records[:250] if i == 0 else records:
            places, cost = spots.get(f"2030-{at.month - 1:02d}", ([], None))
            if lat is not None and cost is not None:
                gap = min(((lat - x) ** 2 + (lon - y) ** 2) ** 0.5 for x, y in places)
                if gap > cost:
                    expected[point] = (at, lat, lon, cost)
        for _ in range(2):  # another run without new files adds nothing
            found = jobs.run_pickup_alerts(spark, f"{tmp_path}/in/b*/*.parquet", spark.createDataFrame([], schema).schema,
                                           str(tmp_path / "work"), hotspots).collect()
            assert len(found) == len(expected)
            assert {r.point_id: (r.pickup_ts, r.lat, r.lon, r.threshold) for r in found} == expected
    assert len(expected) > 20
