"""Parsing of delivered text files on small lines built here, odd ones included."""
from kestrel.sources import points as P


def _feed(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)],
                                 "file_name string, line_no long, line string")


def test_point_lines(spark):
    # Made-up point lines for the test: CRLF, spaces, a trailing comma, a header and bad tokens.
    lines = ["x,y", "1.0,2.0\r", " 3, 4", "5,6,", "NaN,1", "1.2.3,4", "", "   ", "1e400,1", "1,2,3", "-1.5e2,+2"]
    df = spark.createDataFrame([("s", i + 1, s) for i, s in enumerate(lines)], "set_name string, line_no long, line string")
    pts, rejects = P.parse_point_lines(df)
    got = {r["point_id"]: r["coords"] for r in pts.collect()}
    assert got == {2: [1.0, 2.0], 3: [3.0, 4.0], 4: [5.0, 6.0], 11: [-150.0, 2.0]}
    reasons = {r["line_no"]: r["reason"] for r in rejects.collect()}
    assert reasons == {1: "not_number", 5: "not_number", 6: "not_number", 7: "blank", 8: "blank",
                       9: "not_finite", 10: "dimension"}
    summary = P.point_set_summary(df).collect()[0]
    assert (summary["n_lines"], summary["n_points"], summary["n_rejected"], summary["dim"]) == (11, 4, 7, 2)


def test_vector_validity(spark):
    rows = [(1, "s", [1.0, 2.0], 1), (2, "s", [1.0, float("nan")], 1), (3, "s", None, 1),
            (4, "s", [1.0, 2.0, 3.0], 1), (5, "s", [0.0, 0.0], None), (6, "s", [0.0, 0.0], -1), (7, "s", [0.0, 0.0], 0)]
    df = spark.createDataFrame(rows, "point_id long, set_name string, coords array<double>, weight long")
    assert sorted(r["point_id"] for r in P.valid_vector_points(df).collect()) == [1, 7]
    q = {r["check_name"]: r["n_rows"] for r in P.vector_quality(df).collect()}
    assert q == {"null_coords": 1, "bad_element": 1, "wrong_dimension": 1, "bad_weight": 2, "valid": 2}
