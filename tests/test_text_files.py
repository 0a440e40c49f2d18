"""Text files keep their line numbers, also when several tasks read one file."""
import pytest
from kestrel.sources import points as P
from kestrel.sources import text_files


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    texts = {name: [f"{i},{i % 7}.5" for i in range(n)] for name, n in (("a.txt", 3000), ("b.txt", 1), ("c.txt", 40))}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    (tmp_path / "empty.txt").write_text("")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = text_files.point_files(spark, str(tmp_path))
        assert lines.select("line").rdd.getNumPartitions() > 3
        found = {(r.set_name.rsplit("/", 1)[1], r.line_no): r.line for r in lines.collect()}
        points, rejects = P.parse_point_lines(lines)
        assert (points.count(), rejects.count()) == (3041, 0)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == {(name, i + 1): line for name, lines in texts.items() for i, line in enumerate(lines)}
