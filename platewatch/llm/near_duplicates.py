"""Near-duplicate groups by circulant MinHash and exact Jaccard verification.

Two permutations give the whole signature: the first shuffles the shingles, and
the second, shifted by one more step for each coordinate, ranks them.  Texts
that agree on a band of coordinates share a bucket.  Candidates from the
buckets are confirmed on their full shingle sets, and links join into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, stored
from .common import map_texts, table

BANDS, ROWS = 40, 5  # at a similarity of 0.8 a pair shares no band with a chance of 1 in 8 million
SHIFT = np.uint32(0x9E3779B1)
SMALL_BUCKET = 16
BLOCK = 1 << 16
TILE_TEXTS, TILE_SHINGLES = 1024, 1 << 20  # what a chunk of a large bucket holds, about
TASK_LINKS = 1 << 18  # links that one task reduces to a spanning set


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def shuffled(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The distinct shingles of ``size`` words as sorted 64-bit hashes.

    Only A to Z are lower-cased, and only ASCII white space parts words.  A text
    of fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + shuffled(each[i:i + len(mixed)])
    return np.unique(shuffled(mixed))


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """A row for each of the (non-empty) sets: the least rank under every shift of the second permutation."""
    found = np.empty((len(sets), coordinates), np.uint32)
    first = 0
    while first < len(sets):
        last, size = first, 0
        while last < len(sets) and (last == first or size + len(sets[last]) <= BLOCK):
            size += len(sets[last])
            last += 1
        shifted = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(s) for s in sets[first:last - 1]])
        for k in range(coordinates):
            rank = (shifted ^ (shifted >> np.uint32(16))) * np.uint32(0x7FEB352D)
            rank ^= rank >> np.uint32(15)
            rank *= np.uint32(0x846CA68B)
            found[first:last, k] = np.minimum.reduceat(rank, starts)
            shifted += SHIFT
        first = last
    return found


def sketcher(size: int):
    hashes = WordHashes()

    def sketch(texts: list[str | None]) -> list:
        sets = [shingles(t, size, hashes) for t in texts]
        full = [s for s in sets if len(s)]
        bands = signatures(full, BANDS * ROWS).reshape(len(full), BANDS, ROWS).astype(np.uint64)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
        for row in range(ROWS):
            keys = shuffled(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
        offsets = np.cumsum([0] + [BANDS if len(s) else 0 for s in sets])
        return [[len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.reshape(-1).view(np.int64)))]
    return sketch


def shared_buckets(classes: DataFrame) -> DataFrame:
    """``id``, ``n_shingles``, ``bucket`` and the bucket's ``size`` for every bucket of two or more classes."""
    memberships = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = memberships.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return memberships.join(sizes, "bucket")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of classes that share a bucket; their number grows with the classes.

    A bucket of up to ``SMALL_BUCKET`` classes gives all its pairs.  In a larger
    one every class meets the bucket's centre (the class that most others
    share buckets with) and a few others, which differ from bucket to bucket.
    That joins most of a large group; ``remaining_links`` settles the other pairs.
    """
    weight = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    large = shared.where(F.col("size") > SMALL_BUCKET)
    centres = (large.join(weight, "id").groupBy("bucket")
               .agg(F.max(F.struct("weight", (-F.col("id")).alias("minus_id"))).alias("top"))
               .select("bucket", (-F.col("top.minus_id")).alias("centre")))
    stars = large.join(centres, "bucket").select("id", F.col("centre").alias("other"))
    parts = F.when(F.col("size") > SMALL_BUCKET, F.ceil(F.col("size") / 4)).otherwise(1)
    met = (shared.groupBy("bucket", F.pmod(F.xxhash64("id", "bucket"), parts).alias("part"))
           .agg(F.collect_list("id").alias("ids")).where(F.size("ids") > 1)
           .select("ids", F.explode("ids").alias("id")).select("id", F.explode("ids").alias("other")))
    return (stars.unionByName(met).where("id != other")
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def merged_buckets(members: DataFrame) -> DataFrame:
    """``members`` with buckets that overlap made one wherever that takes fewer comparisons than each on its own."""
    firsts = members.groupBy("bucket").agg(F.min("id").alias("id"), F.count("*").alias("texts"))
    areas = stored(connected(members.select("bucket", F.col("id").alias("a"))
                             .join(firsts.select("bucket", F.col("id").alias("b")), "bucket").where("a != b")
                             .select("a", "b")).withColumnRenamed("component", "area"), "areas")
    placed = firsts.join(areas, "id").select("bucket", "area", "texts")
    merged = (areas.groupBy("area").agg(F.count("*").alias("all"))
              .join(placed.groupBy("area").agg(F.sum(F.col("texts") * F.col("texts")).alias("apart")), "area")
              .where(F.col("all") * F.col("all") <= F.col("apart")).select("area", F.col("area").alias("merged")))
    return (members.join(placed.join(merged, "area", "left").select("bucket", "merged"), "bucket")
            .withColumn("bucket", F.coalesce("merged", "bucket")).drop("merged").distinct())


def tiles(members: DataFrame) -> DataFrame:
    """``tile``, ``side``, ``id`` and ``component``: any two members of a bucket from different components meet in a tile.

    A bucket is cut into chunks of bounded size, and every two chunks make a
    tile.  A component that fills more than one chunk has chunks of its own,
    which need not meet.  Side 2 stands for both sides.
    """
    load = F.greatest(F.count("*") / TILE_TEXTS, F.sum("n_shingles") / TILE_SHINGLES)
    components = members.groupBy("bucket", "component").agg(load.alias("load"))
    rest = components.groupBy("bucket").agg(F.sum(F.when(F.col("load") <= 1, F.col("load")).otherwise(0)).alias("rest"))
    own = F.col("load") > 1
    slot = F.when(own, F.pmod(F.xxhash64("id"), F.ceil("load"))).otherwise(
        F.pmod(F.xxhash64("component"), F.greatest(F.ceil("rest"), F.lit(1))))
    chunk = F.struct(own.alias("own"), F.when(own, F.col("component")).otherwise(0).alias("of"), slot.alias("slot"))
    dealt = stored(members.join(components, ["bucket", "component"]).join(rest, "bucket")
                   .select("bucket", "id", "component", chunk.alias("chunk")), "chunks")
    chunks = dealt.select("bucket", "chunk").distinct()
    met = (chunks.join(chunks.withColumnRenamed("chunk", "other"), "bucket")
           .where("chunk <= other and not (chunk.own and other.own and chunk.of = other.of)")
           .withColumn("tile", F.xxhash64("bucket", "chunk", "other")))
    sides = F.when(F.col("chunk") == F.col("other"), F.array(F.struct("chunk", F.lit(2).alias("side")))).otherwise(
        F.array(F.struct("chunk", F.lit(0).alias("side")), F.struct(F.col("other").alias("chunk"), F.lit(1).alias("side"))))
    return (dealt.join(met.select("bucket", "tile", F.inline(sides)), ["bucket", "chunk"])
            .select("tile", "side", "id", "component"))


def union_find():
    """A function that joins the groups of two nodes and tells whether they were apart."""
    root: dict[int, int] = {}

    def top(c: int) -> int:
        while root.setdefault(c, c) != c:
            root[c] = c = root[root[c]]
        return c

    def join(a: int, b: int) -> bool:
        a, b = top(a), top(b)
        root[a] = b
        return a != b
    return join


def spanning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task without those whose ends its earlier links already connect."""
    joins = union_find()
    for batch in batches:
        yield batch.filter(pa.array(list(map(joins, batch["a"].to_pylist(), batch["b"].to_pylist())), pa.bool_()))


def tile_links(percent: int):
    """A function from a tile to links that join all components with similar texts on its two sides."""
    def compare(tile: pa.Table) -> pa.Table:
        side, component = tile["side"].to_numpy(), tile["component"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in tile["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        rows = np.repeat(np.arange(len(sets)), sizes)
        _, columns, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles of one text only add nothing, and a text made up mostly of them resembles no other.
        likely = 100 * np.bincount(rows, times[columns] > 1, len(sets)) >= percent * sizes
        used = (times[columns] > 1) & likely[rows]
        rows, columns = rows[used], np.unique(columns[used], return_inverse=True)[1]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        first, second = np.flatnonzero(likely & (side != 1)), np.flatnonzero(likely & (side != 0))
        common = np.zeros((len(first), len(second)))
        for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
            low, high = np.searchsorted(columns, (start, start + 4096))
            holds = np.zeros((len(sets), 4096), np.float32)
            holds[rows[low:high], columns[low:high] - start] = 1
            common += holds[first] @ holds[second].T
        either = sizes[first][:, None] + sizes[second] - common
        x, y = np.nonzero((100 * common >= percent * either) & (component[first][:, None] != component[second]))
        joins = union_find()
        links = [joins(a, b) for a, b in zip(component[first[x]].tolist(), component[second[y]].tolist(), strict=True)]
        at = pa.array(np.flatnonzero(np.array(links, bool)))
        return pa.table({"a": pa.array(component[first[x]], pa.int64()).take(at),
                         "b": pa.array(component[second[y]], pa.int64()).take(at)})
    return compare


def remaining_links(shared: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame | None:
    """Links ``a``, ``b`` between components of ``groups`` that have similar texts in one large bucket.

    Buckets whose texts are all in one component are settled.  In the others
    every two texts of different components are compared.
    """
    members = (shared.where(F.col("size") > SMALL_BUCKET).join(groups, "id", "left")
               .select("bucket", F.col("id").cast("bigint"), "n_shingles",
                       F.coalesce("component", "id").cast("bigint").alias("component")))
    mixed = (members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least != most").select("bucket"))
    members = stored(members.join(mixed, "bucket"), "mixed-buckets")
    if members.isEmpty():
        return None
    sets = map_texts(texts.join(members.select("id").distinct().hint("shuffle_hash"), "id"), "text", ["id"],
                     "shingles binary", lambda: shingle_bytes(words))
    return (tiles(stored(merged_buckets(members), "merged-buckets")).join(stored(sets.where("length(shingles) > 0"), "shingle-sets"), "id")
            .groupBy("tile").applyInArrow(tile_links(percent), "a bigint, b bigint"))


def shingle_bytes(size: int):
    hashes = WordHashes()
    return lambda texts: [[shingles(t, size, hashes).tobytes() for t in texts]]


def verifier(size: int, percent: int):
    hashes = WordHashes()
    known = lru_cache(512)(lambda text: shingles(text, size, hashes))

    def verify(first: list[str], second: list[str]) -> list[list[bool]]:
        found = []
        for a, b in zip(map(known, first), map(known, second), strict=True):
            if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                found.append(False)
                continue
            common = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * common >= percent * (len(a) + len(b) - common))
        return [found]
    return verify


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) for every end of the links ``a``, ``b``.

    First each task cuts its share of the links down to a spanning set, which
    leaves at most one link per node and task of a group with far more links
    than members.  Then in each round every node joins the neighbour (or itself)
    that comes first in a random order, and the links between joined nodes disappear.
    """
    links = stored(links.select(F.col("a").cast("bigint"), F.col("b").cast("bigint")), "all-links")
    ship_package()
    links = links.repartition(1 + links.count() // TASK_LINKS).mapInArrow(spanning, "a bigint, b bigint")
    both = F.array(*[F.struct(F.col(x).alias("id"), F.col(y).alias("other")) for x, y in ("ab", "ba")])
    edges = stored(links.select(F.inline(both)), "links")
    names, turn = None, 0
    while names is None or not edges.isEmpty():
        turn += 1
        rank = [F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("id")) for c in ("id", "other")]
        joined = stored(edges.groupBy("id").agg(F.least(F.min(rank[0]), F.min(rank[1])).alias("first"))
                        .select("id", F.col("first.id").alias("into")), "joined")
        if names is None:
            names = joined.withColumnRenamed("into", "root")
        else:
            names = stored(names.join(joined.select(F.col("id").alias("root"), "into"), "root", "left")
                           .select("id", F.coalesce("into", "root").alias("root")), "roots")
        edges = stored(edges.join(joined, "id").select("other", F.col("into").alias("id"))
                       .join(joined.select(F.col("id").alias("other"), F.col("into").alias("far")), "other")
                       .where("id != far").select("id", F.col("far").alias("other")).distinct(), "links")
    least = names.groupBy("root").agg(F.min("id").alias("component"))
    return names.join(least, "root").select("id", "component")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    Texts whose shingle sets of ``words`` words have a Jaccard similarity of at
    least ``percent`` are linked.  Ids are whole numbers; a group is named by
    its smallest, and that document is kept.  Texts without words and rows with
    a null id have no links.  Rows that repeat an id repeat in the result.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(map_texts(texts, "text", ["id"], "n_shingles bigint, content binary, bands array<bigint>",
                                lambda: sketcher(words)), "sketches")
    # Texts with the same set are one class from here on, so thousands of copies cost no more than one.
    classes = stored(sketches.where("content is not null and id is not null").groupBy("content")
                     .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
                     "classes")
    shared = stored(shared_buckets(classes), "shared-buckets")
    pairs = stored(candidate_pairs(shared), "candidates")
    ends = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    compared = stored(texts.join(ends.hint("shuffle_hash"), "id"), "compared-texts")
    both = (pairs.join(compared.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(compared.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))
    links = map_texts(both, ["text_a", "text_b"], ["a", "b"], "linked boolean", lambda: verifier(words, percent))
    groups = connected(links.where("linked").select("a", "b"))
    remaining = remaining_links(shared, groups, texts, words, percent)
    if remaining is not None:
        merged = connected(remaining).select(F.col("id").alias("component"), F.col("component").alias("into"))
        groups = (classes.select("id").distinct().join(groups, "id", "left")
                  .select("id", F.coalesce("component", "id").alias("component")).join(merged, "component", "left")
                  .select("id", F.coalesce("into", "component").alias("component")))
    named = classes.select("content", "id").join(groups, "id", "left").select(
        "content", F.coalesce("component", "id").alias("component"))
    return sketches.select("id", "n_shingles", "content").join(named, "content", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == F.coalesce("component", "id"))).alias("kept"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of four words."""
    return near_duplicates(table(spark, folder, "documents"), words=4)
