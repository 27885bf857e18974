"""Merges, refreshes and streams: order-free, idempotent, restart-safe, and equal to the batch jobs."""

from pyspark.sql import functions as F

from platewatch.operators.rates import inspection_rates
from platewatch.operators.relational import latest_per_key
from platewatch.operators.reviews import top_per_group
from platewatch.operators.tones import latest_responses
from platewatch.plans.inspections import merge_inspections, refresh_rates
from platewatch.plans.tones import merge_responses
from platewatch.sources.readers import read_table
from platewatch.streaming.rates import stream_rates
from platewatch.streaming.reviews import stream_review_counts, stream_top_reviews


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def split3(df):
    h = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(3))
    return [df.where(h == i) for i in range(3)]


def test_upsert_is_order_free_and_idempotent(spark, odd, scratch):
    raw = read_table(spark, odd, "inspections")
    expected = rows(latest_per_key(raw, "SERIAL_NUMBER", F.col("RECORD_UPDATED")))
    a, b, c = split3(raw)
    for order, root in (((a, b, c), f"{scratch}/one"), ((c, a, b), f"{scratch}/two")):
        for i, part in enumerate(order):
            merge_inspections(spark, root, part, f"d{i}")
        assert rows(merge_inspections(spark, root, a)) == expected
    again = merge_inspections(spark, f"{scratch}/one", b, "d1")
    assert rows(again) == expected


def test_refresh_counts_a_delivery_once(spark, odd, scratch):
    raw = read_table(spark, odd, "inspections")
    early, late, last = split3(raw)
    refresh_rates(spark, scratch, early, "e")
    refresh_rates(spark, scratch, late.unionByName(last), "l")
    got = refresh_rates(spark, scratch, late.unionByName(last), "l")
    assert rows(got) == rows(inspection_rates(raw))


def test_tone_upsert_matches_latest(spark, odd, scratch):
    raw = read_table(spark, odd, "tone_responses")
    a, b, c = split3(raw)
    for i, part in enumerate((b, c, a)):
        got = merge_responses(spark, scratch, part, f"d{i}")
    norm = lambda df: sorted((r["review_id"], str(r["scored_at"]), tuple(r["tones"] or ())) for r in df.collect())
    assert norm(got) == norm(latest_responses(raw))


def deliver(spark, df, folder, parts):
    for i, part in enumerate(parts):
        part.write.mode("overwrite").parquet(f"{folder}/delivery={i}")


def test_rate_stream_restarts_without_double_counting(spark, odd, scratch):
    raw = read_table(spark, odd, "inspections")
    a, b, c = split3(raw)
    land, target, ckpt = f"{scratch}/landing", f"{scratch}/rates", f"{scratch}/ckpt"
    a.write.parquet(f"{land}/d0")
    stream_rates(spark, f"{land}/d0", target, ckpt)
    # A second run over the same files with the same progress adds nothing.
    stream_rates(spark, f"{land}/d0", target, ckpt)
    # New deliveries (including rows that are years late) join the same stream folder.
    b.unionByName(c).write.mode("append").parquet(f"{land}/d0")
    got = stream_rates(spark, f"{land}/d0", target, ckpt, max_files_per_trigger=1)
    assert rows(got) == rows(inspection_rates(raw))


def test_review_streams_equal_batch(spark, odd, scratch):
    raw = read_table(spark, odd, "reviews")
    land = f"{scratch}/reviews"
    for part in split3(raw):
        part.write.mode("append").parquet(land)
    top = stream_top_reviews(spark, land, f"{scratch}/top", f"{scratch}/ck1", max_files_per_trigger=1)
    flat = (raw.select("business_id", "review_id", F.col("votes")["useful"].alias("useful"), "text")
            .where(F.col("text").isNotNull() & (F.col("useful") > 0)))
    expected = top_per_group(flat, "business_id").select("business_id", "rank", "review_id", "useful", "text")
    assert rows(top) == rows(expected)
    assert top.groupBy("business_id").count().agg(F.max("count")).first()[0] <= 10
    counts = stream_review_counts(spark, land, f"{scratch}/counts", f"{scratch}/ck2", max_files_per_trigger=1)
    distinct = raw.dropDuplicates(["review_id"])
    useful = F.col("votes")["useful"]
    exp = distinct.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count(F.when(useful > 0, 1)).alias("useful_reviews"),
        F.sum(F.coalesce(useful, F.lit(0))).alias("useful_votes"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    assert rows(counts) == rows(exp)


def test_small_delivery_rewrites_only_its_buckets(spark, odd, scratch):
    from platewatch.sources.versioned import BucketedTable
    raw = read_table(spark, odd, "inspections")
    merge_inspections(spark, scratch, raw, "all")
    before = BucketedTable(spark, scratch, "SERIAL_NUMBER").manifest()
    one = raw.orderBy("SERIAL_NUMBER").limit(1).withColumn("RECORD_UPDATED", F.col("RECORD_UPDATED") + F.expr("INTERVAL 1 DAY"))
    merged = merge_inspections(spark, scratch, one, "one")
    after = BucketedTable(spark, scratch, "SERIAL_NUMBER").manifest()
    changed = [b for b in after if after[b] != before.get(b)]
    assert len(changed) == 1
    assert merged.count() == raw.select("SERIAL_NUMBER").distinct().count()


def test_tone_profile_stream_equals_batch(spark, odd, scratch):
    from platewatch.plans.reviews import linked_reviews, top_reviews
    from platewatch.plans.tones import profiles_from_responses
    from platewatch.streaming.tones import stream_tone_profiles
    top = top_reviews(linked_reviews(spark, odd))
    top.write.parquet(f"{scratch}/top")
    top = spark.read.parquet(f"{scratch}/top")
    raw = read_table(spark, odd, "tone_responses")
    for part in split3(raw):
        part.write.mode("append").parquet(f"{scratch}/landing")
    got = stream_tone_profiles(spark, f"{scratch}/landing", top.select("review_id", "lv_id"), f"{scratch}/state",
                               max_files_per_trigger=1)
    expected = profiles_from_responses(top, raw, "lv_id", ()).select(*got.columns)
    norm = lambda df: sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert norm(got) == norm(expected)


def test_streams_read_tables_stored_as_folders(spark, odd, scratch):
    from platewatch.streaming.rates import streaming_rates_job
    from platewatch.streaming.reviews import streaming_top_reviews_job
    for name in ("inspections", "reviews"):
        read_table(spark, odd, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert rows(streaming_rates_job(spark, scratch)) == rows(inspection_rates(read_table(spark, odd, "inspections")))
    assert rows(streaming_top_reviews_job(spark, scratch)) == rows(streaming_top_reviews_job(spark, odd))


def test_a_new_checkpoint_loses_no_batches(spark, odd, scratch):
    raw = read_table(spark, odd, "inspections")
    a, b, c = split3(raw)
    a.write.parquet(f"{scratch}/first")
    b.unionByName(c).write.parquet(f"{scratch}/second")
    stream_rates(spark, f"{scratch}/first", f"{scratch}/rates", f"{scratch}/checkpoint-1")
    got = stream_rates(spark, f"{scratch}/second", f"{scratch}/rates", f"{scratch}/checkpoint-2")
    assert rows(got) == rows(inspection_rates(raw))


def test_a_table_keeps_its_number_of_buckets(spark, odd, scratch):
    raw = read_table(spark, odd, "inspections")
    merge_inspections(spark, scratch, raw, "first", buckets=4)
    assert rows(merge_inspections(spark, scratch, raw, "again", buckets=9)) == rows(
        latest_per_key(raw, "SERIAL_NUMBER", F.col("RECORD_UPDATED")))
