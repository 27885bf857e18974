"""Sources and sinks: round trips through fresh folders, declared schemas and schema discovery."""

from platewatch.plans import reviews
from platewatch.sources.readers import read_table
from platewatch.sources.schemas import schema_of
from platewatch.sources.writers import load_report, write_csv, write_csv_shards, write_lines


def test_report_round_trip_and_append(spark, scratch):
    # Made-up report rows for the test.
    rows = [("Casa, \"Uno\"", 4.5, 1.25, "Low"), ("B", 2.0, 3.0, "High")]
    report = spark.createDataFrame(rows, "name string, score double, vio_per_year double, risk string")
    write_csv(report, f"{scratch}/csv")
    once = load_report(spark, f"{scratch}/csv", f"{scratch}/table")
    assert sorted(tuple(r) for r in once.collect()) == sorted(rows)
    assert load_report(spark, f"{scratch}/csv", f"{scratch}/table").count() == 4
    assert load_report(spark, f"{scratch}/csv", f"{scratch}/table", mode="overwrite").count() == 2


def test_csv_keeps_every_character(spark, scratch):
    # Made-up names that a careless export would change.
    names = [" Cafe ", "", None, "Two\nlines", "a;b, c", "\ttab"]
    report = spark.createDataFrame([(n, 1.0, 2.0, "Low") for n in names],
                                   "name string, score double, vio_per_year double, risk string")
    write_csv(report, f"{scratch}/csv")
    back = [r[0] for r in load_report(spark, f"{scratch}/csv", f"{scratch}/table").collect()]
    assert sorted(back, key=str) == sorted(names, key=str)
    tasks = spark.createDataFrame([(" outer ", "b ")], "rev1 string, rev2 string")
    write_csv_shards(tasks, f"{scratch}/shards")
    assert tuple(spark.read.csv(f"{scratch}/shards").first()) == (" outer ", "b ")


def test_lines_and_shards(spark, scratch, small):
    pairs = reviews.review_pairs_job(spark, small)
    n = pairs.count()
    assert write_csv_shards(pairs, f"{scratch}/shards", 3, ";") == n
    back = spark.read.option("sep", ";").csv(f"{scratch}/shards")
    assert back.count() == n and len(back.inputFiles()) <= 3
    df = spark.createDataFrame([("a;b",), ("c",)], "line string")
    write_lines(df, "line", f"{scratch}/lines")
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/lines").collect()) == ["a;b", "c"]


def test_csv_and_json_sources_round_trip(spark, scratch, small):
    from platewatch.sources.readers import read_csv, read_json
    est = read_table(spark, small, "establishments")
    (est.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/est_csv"))
    back = read_csv(spark, f"{scratch}/est_csv", schema=schema_of("establishments"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, est.collect()), key=str)
    rev = read_table(spark, small, "reviews")
    rev.write.json(f"{scratch}/rev_json")
    again = read_json(spark, f"{scratch}/rev_json", schema=schema_of("reviews"))
    assert sorted(map(str, again.collect())) == sorted(map(str, rev.collect()))


def test_exact_files_give_every_value_back(spark, scratch):
    """Made-up texts that careless files would change, and a record that doesn't fit the schema."""
    from datetime import datetime

    from platewatch.plans.imports import import_files
    from platewatch.sources.readers import read_exact_csv, read_exact_json
    from platewatch.sources.writers import write_exact_csv, write_exact_json
    texts = ["", None, " ", " a ", 'say "hi"', '"', '""', "a,b", "one\ntwo", "one\r\ntwo", "back\\slash", '\\"', "é😀", "#x", "null", "\\N", "-"]
    rows = [(i, t, t, t, i if t else None, t, None, datetime(2020, 1, 2, 3, 4, 5, 678901)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, schema_of("inspections"))
    for write, read in ((write_exact_csv, read_exact_csv), (write_exact_json, read_exact_json)):
        out = f"{scratch}/{read.__name__}"
        write(table, f"{out}/files")
        found, counts = import_files(spark, f"{out}/files", "inspections", f"{out}/tables", read)
        assert sorted(map(tuple, found.collect())) == rows and counts == {"imported": len(rows), "unreadable": 0}
    with open(f"{scratch}/bad.json", "w") as file:
        file.write('{"SERIAL_NUMBER": 1}\n{"SERIAL_NUMBER": "many"}\n{broken\n')
    found, counts = import_files(spark, f"{scratch}/bad.json", "inspections", f"{scratch}/tables", read_exact_json)
    assert [r.SERIAL_NUMBER for r in found.collect()] == [1] and counts == {"imported": 1, "unreadable": 2}
    with open(f"{scratch}/bad.csv", "w") as file:
        file.write(",".join(table.columns) + "\n1,p,d,t,3,A,,\nmany,p,d,t,3,A,,\n")
    found, counts = import_files(spark, f"{scratch}/bad.csv", "inspections", f"{scratch}/more", read_exact_csv)
    assert [r.SERIAL_NUMBER for r in found.collect()] == [1] and counts == {"imported": 1, "unreadable": 1}
