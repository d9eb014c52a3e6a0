"""Reading uploaded CSV files as text, with exact line numbers."""

from movegraph.plans.ingest import move_graph_from_lines
from movegraph.sources.csv_lines import read_csv_files, typed_lines


def test_read_csv_files_numbers_lines(spark, tmp_path):
    # Made-up uploads: a padded field, an empty field, a repeated header.
    (tmp_path / "a.csv").write_text(
        "driverId,lat,long,time\n"
        "7, 35.70 ,51.30,2024-03-05 10:00:00\n"
        "7,35.71,,2024-03-05 10:00:05\n"
        "driverId,lat,long,time\n"
        "8,35.72,51.31,2024-03-05T10:00:10.25\n"
    )
    (tmp_path / "b.csv").write_text("driverId,lat,long,time\n9,35.73,51.32,2024-03-05 11:00:00\n")
    rows = read_csv_files(spark, str(tmp_path)).collect()
    got = sorted((r.file.rsplit("/", 1)[-1], r.line, r.driverId, r.lat, r.long, r.time) for r in rows)
    assert got == [
        ("a.csv", 2, "7", " 35.70 ", "51.30", "2024-03-05 10:00:00"),
        ("a.csv", 3, "7", "35.71", None, "2024-03-05 10:00:05"),
        ("a.csv", 4, "driverId", "lat", "long", "time"),
        ("a.csv", 5, "8", "35.72", "51.31", "2024-03-05T10:00:10.25"),
        ("b.csv", 2, "9", "35.73", "51.32", "2024-03-05 11:00:00"),
    ]
    outcomes = sorted((r.line, r.outcome) for r in typed_lines(read_csv_files(spark, str(tmp_path))).collect() if r.file.endswith("a.csv"))
    assert outcomes == [(2, "ok"), (3, "empty_field"), (4, "header"), (5, "ok")]


def test_large_file_is_read_in_splits_with_exact_line_numbers(spark, tmp_path):
    # Made-up upload whose latitudes are the line numbers.
    (tmp_path / "big.csv").write_text("driverId,lat,long,time\r\n" + "".join(f"7,{i},51.3,\r\n" for i in range(2, 5_000)) + "\n8,5001,1,")
    (tmp_path / "small.csv").write_text("driverId,lat,long,time\n7,2,51.3,")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_csv_files(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 5_000 and all(r.line == int(r.lat) for r in rows)


def test_uploads_are_checked_once(spark):
    """The edges are made from stored lines, so no step parses or snaps them again."""
    lines = [("f", n, "a", lat, "51.3", f"2024-03-05 12:00:0{n}") for n, lat in enumerate(("35.70", "35.72", "x", "35.70"))]
    typed = typed_lines(spark.createDataFrame(lines, "file string, line long, driverId string, lat string, long string, time string"))
    edges = move_graph_from_lines(typed).edges()
    assert edges.count() == 2
    assert "PythonUDF" not in (plan := edges._jdf.queryExecution().optimizedPlan().toString()) and "snap(" not in plan
