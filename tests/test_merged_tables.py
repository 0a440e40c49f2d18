"""Merged tables: what a merge writes, and what the table then reads as."""
from kestrel.operators import invoices as I
from kestrel.sources import store


def test_a_merge_writes_only_what_it_brings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FOLD_EVERY", 4)
    table, columns = str(tmp_path / "lines"), ["transaction_id", "line_no", "quantity", "loaded_at"]
    latest = lambda rows: I.latest_versions(rows, columns)
    merge = lambda rows: store.merge_into(spark, table, spark.createDataFrame(rows, "transaction_id string, line_no int, quantity int, loaded_at int"), latest)
    state = {}
    for load in range(1, 5):
        # New lines, a correction of the first one, and an old version that comes too late.
        rows = [(f"T{load}", 1, load, load), ("T1", 1, 100 + load, load), ("T1", 1, -1, 0)]
        rows = rows[1:] if load == 1 else rows
        for again in range(2 if load == 2 else 1):
            found = merge(rows)
        for key, _, quantity, at in rows:
            state[key] = max(state.get(key, (-1, 0)), (at, quantity))
        assert sorted(tuple(r) for r in found.collect()) == sorted((k, 1, q, at) for k, (at, q) in state.items())
    sizes = [spark.read.parquet(store._version_path(table, v)).count() for v in store._versions(spark, table)]
    assert sizes == [1, 2, 2, 3, 2]  # the second load came twice; the fourth version is whole
