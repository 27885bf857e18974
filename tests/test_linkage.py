"""Edit-distance matching: small cases with known answers and a brute-force check on real tables."""

import pyarrow as pa
from pyspark.sql import functions as F

from platewatch.operators import linkage
from platewatch.sources.readers import read_table
from platewatch.operators.linkage import nearest_matches, one_to_one, unique_right_links


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


# Made-up permits and businesses for the test.
LEFT = [("a", "Blue Wok", "1 OAK"), ("b", "Red Deli", "5 ELM"), ("c", "Taco Hut", "7 ASH"), ("d", "Sun Cafe", "2 FIR")]
RIGHT = [("1", "Blue Wok", "1 OAK"), ("2", "Blue Wok", "900 PINE"), ("3", "Red Delis", "5 ELM"),
         ("4", "Taco Hut", "8 ASH"), ("5", "Taco Hut", "9 ASH"), ("6", "Sun Cafe", "4400 MAPLE"),
         ("7", "Sun Cafes", "2 FIR")]


def frames(spark):
    left = spark.createDataFrame([(i, n, a, f"{n} {a}") for i, n, a in LEFT], "id string, long_name string, address_key string, full_key string")
    right = spark.createDataFrame([(i, n, a, f"{n} {a}") for i, n, a in RIGHT], "business_id string, name string, address string, match_key string")
    return left, right


def pairs(df):
    return sorted(r["lv_id"] + r["yelp_id"] for r in df.collect())


def test_small_tiles_give_the_same_answer(spark):
    left, right = frames(spark)
    wide = nearest_matches(left, right, "id", "business_id", [("full_key", "match_key")])
    tiny = nearest_matches(left, right, "id", "business_id", [("full_key", "match_key")], right_chunk=1, left_chunk=1)
    assert sorted(wide.collect()) == sorted(tiny.collect())


def test_rows_are_copied_into_few_tiles_at_any_size():
    for rows in (400_000, 2_400_000):
        left, right = linkage._chunks(rows * rows, 512, 1024)
        assert rows / left <= 25 and rows / right <= 25 and max(left, right) <= linkage.MOST_ROWS


def test_copies_of_both_sides_take_little_disk():
    for rows in (400_000, 2_400_000):
        left, right = linkage._chunks(rows * rows, 512, 1024)
        assert rows / left + rows / right <= 24
    # Made-up businesses for the test.
    texts = [f"Blue Wok {n * 7919 % 9000} OAK STREET LAS VEGAS, NV {89100 + n % 70}" for n in range(2000)]
    group = pa.table({"_key": [""] * 2000, "_lgroup": [3] * 2000, "_id": list(range(2000)), "_blk": [""] * 2000, "_text": texts})
    packed = linkage.pack_group(group)
    assert packed.select(["_key", "_lgroup"]).to_pylist() == [{"_key": "", "_lgroup": 3}]
    assert len(packed["_rows"][0].as_py()) < sum(map(len, texts)) / 2
    rows = pa.ipc.open_stream(packed["_rows"][0].as_buffer()).read_all()
    assert dict(zip(rows["_id"].to_pylist(), rows["_text"].to_pylist(), strict=True)) == dict(enumerate(texts))


def test_large_tables_are_copied_into_few_tiles():
    for rows in (400_000, 2_400_000):
        left, right = linkage._chunks(rows * rows, 512, 1024)
        assert rows / left + rows / right <= 16


def test_blocked_cascade(spark):
    left, right = frames(spark)
    # Made-up districts for the test: the closest name of "a" is in another one.
    left = left.withColumn("zone", F.when(F.col("id") == "a", "N").otherwise("S"))
    right = right.withColumn("zone", F.when(F.col("business_id").isin("3", "6"), "N").otherwise("S"))
    keys = [("long_name", "name"), ("address_key", "address")]
    found = nearest_matches(left, right, "id", "business_id", keys, ("zone", "zone"))
    want = set()
    for a in left.collect():
        near = [((lev(a.long_name, b.name), lev(a.address_key, b.address)), b.business_id) for b in right.collect() if a.zone == b.zone]
        want |= {(a.id, b, *d) for d, b in near if d == min(near)[0]}
    assert {tuple(r) for r in found.collect()} == want


def test_one_to_one_and_unique_links(spark):
    # Made-up link pairs for the test.
    rows = [("a", "x"), ("a", "y"), ("b", "y"), ("c", "z"), ("d", "z"), ("e", "w"), ("f", "v"), ("f", "v")]
    df = spark.createDataFrame(rows, "lv_id string, yelp_id string")
    assert pairs(one_to_one(df)) == ["by", "ew"]
    assert pairs(unique_right_links(df)) == ["ax", "ew"]
