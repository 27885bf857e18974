"""Record linkage of permits and review-site businesses by edit distance.

Exact nearest-neighbour matching (every permit against every candidate
business, all ties kept) is done without a Cartesian product.  Inside each
block both sides are cut into groups, and every two groups make a tile.  A tile
is one key, so every task holds a bounded slice of work however large a block
is, and only each permit's best candidates leave it.  Groups grow with the
tables, so a group is copied into a bounded number of tiles.  It is compressed
once before that, because the copies lie on disk.  Small blocks share
tiles with others.  Distances count Unicode characters and mind case;
``edit_distance`` computes those of a whole tile together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package, stored
from .edit_distance import Texts, distances, nearest_pairs
from .relational import keep_unique

TILE = ["_key", "_lgroup", "_rchunk"]
ROW = ["_id", "_blk", "_text"]
TILES = 32  # tiles that share the work; more would copy rows more often, and the copies lie on disk
WIDE = 4  # right rows per left row in a tile: more of them rule out more pairs and leave fewer best candidates
MOST_ROWS = 1 << 19  # of a side in a tile, so that it fits into a task's memory
PAIRS_AT_ONCE = 1 << 20  # row pairs of a shared tile that are held together


def nearest_matches(left: DataFrame, right: DataFrame, left_id: str, right_id: str,
                    keys: Sequence[tuple[str, str]], block: tuple[str, str] | None = None,
                    right_chunk: int = 1024, left_chunk: int = 512,
                    distance_names: Sequence[str] | None = None) -> DataFrame:
    """For each left row, all right rows that are lexicographically closest on ``keys``.

    ``keys`` is a list of (left column, right column) string pairs.  The first
    pair's distance is minimised first, then the next among the survivors, and
    so on; all ties are kept.  With ``block`` = (left column, right column) a
    left row is compared only with right rows of an equal, non-null block value.
    Rows with a null key are never candidates.  ``left_chunk`` and ``right_chunk``
    are the rows that a tile takes at least from either side, if there are so many.

    Returns ``(left_id, right_id, d0, d1, ...)`` named by ``distance_names``.
    """
    names = list(distance_names or [f"d{k}" for k in range(len(keys))])
    if len(keys) > 1:
        return _cascade(left, right, left_id, right_id, keys, block, right_chunk, left_chunk, names)
    l, r = (_side(df, id_col, block and block[n], keys[0][n]) for n, (df, id_col) in
            enumerate(((left, left_id), (right, right_id))))
    if block:
        l, r, tiles = _block_tiles(l, r, left_chunk, right_chunk)
    else:
        nl, nr = l.count(), r.count()
        lc, rc = (-(-n // chunk) for n, chunk in zip((nl, nr), _chunks(nl * nr, left_chunk, right_chunk), strict=True))
        l, r = (df.withColumns({"_key": F.lit(""), "_lc": F.lit(lc), "_rc": F.lit(rc)}) for df in (l, r))
        tiles = lc * rc
    # Tiles are few bytes but heavy on CPU: an explicit partition count keeps
    # Spark from packing them into a handful of tasks by their size.
    spark = left.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * tiles)
    kinds = [df.schema["_id"].dataType.simpleString() for df in (l, r)]
    ship_package()
    l, r = _groups(l, "_lgroup", "_lc", "_rchunk", "_rc"), _groups(r, "_rchunk", "_rc", "_lgroup", "_lc")
    local = (l.repartition(parts, *TILE).groupBy(*TILE).cogroup(r.groupBy(*TILE))
             .applyInArrow(match_tile, f"_lid {kinds[0]}, _rid {kinds[1]}, _d int"))
    return _least(local.select(F.col("_lid").alias(left_id), F.col("_rid").alias(right_id), F.col("_d").alias(names[0])), left_id, names)


def _least(pairs: DataFrame, left_id: str, names: Sequence[str]) -> DataFrame:
    """The pairs at each left row's lexicographically smallest distances."""
    least = F.min(F.struct(*names)).over(Window.partitionBy(left_id))
    return pairs.withColumn("_least", least).where(F.struct(*names) == F.col("_least")).drop("_least")


def _cascade(left: DataFrame, right: DataFrame, left_id: str, right_id: str, keys: Sequence[tuple[str, str]],
             block: tuple[str, str] | None, right_chunk: int, left_chunk: int, names: Sequence[str]) -> DataFrame:
    """Matches on several keys: each two different texts of the first key are compared once for all rows that have them.

    The closest texts are then the blocks in which the other keys are compared.
    """
    sides = []
    for n, (df, id_col) in enumerate(((left, left_id), (right, right_id))):
        own = F.col(block[n]) if block else F.lit("")
        text = F.to_json(F.struct(own.alias("b"), F.col(keys[0][n]).alias("t"))) if block else F.col(keys[0][n])
        sides.append(df.select(F.col(id_col).alias("_row"), own.alias("_own"), F.col(keys[0][n]).alias("_first"), text.alias("_text"),
                               *[F.col(pair[n]).alias(f"_o{k}") for k, pair in enumerate(keys[1:])])
                     .dropna(subset=["_own", "_first", *[f"_o{k}" for k in range(len(keys) - 1)]]))
    l, r = sides
    texts = [df.select("_text", "_own", "_first").distinct() for df in sides]
    near = nearest_matches(texts[0], texts[1].withColumnRenamed("_text", "_text_there"), "_text", "_text_there", [("_first", "_first")],
                           block and ("_own", "_own"), right_chunk, left_chunk, ["_d0"])
    l = l.join(near, "_text").withColumn("_row", F.struct("_row", "_d0"))
    found = nearest_matches(l, r.withColumnRenamed("_row", "_there"), "_row", "_there", [(f"_o{k}", f"_o{k}") for k in range(len(keys) - 1)],
                            ("_text_there", "_text"), right_chunk, left_chunk, names[1:])
    return _least(found.select(F.col("_row._row").alias(left_id), F.col("_there").alias(right_id), F.col("_row._d0").alias(names[0]),
                               *names[1:]), left_id, names)


def _side(df: DataFrame, id_col: str, block: str | None, key: str) -> DataFrame:
    """Id, block value and key of the rows that can match, stored because they are counted before they are used."""
    rows = df.select(F.col(id_col).alias("_id"), (F.col(block) if block else F.lit("")).alias("_blk"),
                     F.col(key).alias("_text"))
    return stored(rows.dropna(subset=["_blk", "_text"]), "match-keys")


def _chunks(pairs: int, *least: int) -> list[int]:
    """Rows of either side in a tile, so that about ``TILES`` tiles hold all ``pairs``."""
    return [min(max(chunk, math.isqrt(int(pairs * shape) // TILES)), max(chunk, MOST_ROWS))
            for chunk, shape in zip(least, (1 / WIDE, WIDE), strict=True)]


def _block_tiles(l: DataFrame, r: DataFrame, left_chunk: int, right_chunk: int) -> tuple[DataFrame, DataFrame, int]:
    """Both sides with the tiles of their blocks, and the number of tiles.

    A block with more rows than the smallest tile takes has tiles of its own.  The
    others are dealt into common tiles, as many as their pairs of rows fill.
    """
    counts = (r.groupBy("_blk").agg(F.count("*").alias("_nr")).join(l.groupBy("_blk").agg(F.count("*").alias("_nl")), "_blk"))
    small, pairs = (F.col("_nl") <= left_chunk) & (F.col("_nr") <= right_chunk), F.col("_nl") * F.col("_nr")
    counts = stored(counts.withColumn("_small", small), "match-blocks")
    total = counts.agg(F.sum(F.when(F.col("_small"), pairs)).alias("small"), F.sum(F.when(~F.col("_small"), pairs)).alias("large")).first()
    lc, rc = (F.ceil(F.col(n) / chunk).cast("int") for n, chunk in
              zip(("_nl", "_nr"), _chunks(total["large"] or 0, left_chunk, right_chunk), strict=True))
    own = counts.agg(F.sum(F.when(~F.col("_small"), lc * rc))).first()[0] or 0
    shared = 1 + (total["small"] or 0) // (left_chunk * right_chunk)
    common = F.pmod(F.xxhash64("_blk"), F.lit(shared)).cast("string")
    tiles = counts.select("_blk", lc.alias("_lc"), rc.alias("_rc"),
                          F.when(F.col("_small"), common).otherwise(F.concat(F.lit("="), "_blk")).alias("_key"))
    # toDF gives the right side's columns an identity of their own, which grouping both sides by them needs.
    return l.join(tiles, "_blk"), r.join(tiles.toDF(*tiles.columns), "_blk"), shared + own


def _groups(side: DataFrame, own: str, groups: str, other: str, copies: str) -> DataFrame:
    """A side's groups, one row for each tile that a group belongs to, with the group's rows compressed."""
    count = lambda n: F.greatest(F.col(n), F.lit(1)).cast("int")
    dealt = side.select("_key", F.pmod(F.xxhash64("_id"), count(groups)).cast("int").alias(own), count(copies).alias("_copies"), *ROW)
    packed = dealt.groupBy("_key", own, "_copies").applyInArrow(pack_group, f"_key string, {own} int, _copies int, _rows binary")
    return packed.select("_key", own, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias(other), "_rows")


def pack_group(group: pa.Table) -> pa.Table:
    """A group's rows as one compressed value; like texts lie together, which makes it smaller."""
    rows, out = group.select(ROW).sort_by("_text").combine_chunks(), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(rows)
    return group.drop_columns(ROW).slice(0, 1).append_column("_rows", pa.array([out.getvalue().to_pybytes()], pa.binary()))


def match_tile(left: pa.Table, right: pa.Table) -> pa.Table:
    """Each left row's closest right rows in a tile, whose sides are packed groups."""
    if not left.num_rows or not right.num_rows:
        return pa.table({})
    left, right = (pa.ipc.open_stream(side["_rows"][0].as_buffer()).read_all() for side in (left, right))
    pairs = pd.concat(_tile_pairs(left, right))
    return pa.Table.from_arrays([left["_id"].take(pa.array(pairs["l"])), right["_id"].take(pa.array(pairs["r"])),
                                 pa.array(pairs["d"], pa.int32())], names=["_lid", "_rid", "_d"])


def _tile_pairs(left: pa.Table, right: pa.Table) -> Iterator[pd.DataFrame]:
    """Numbers of the rows and their distance; different texts are compared once."""
    alphabet: dict[str, int] = {}
    (of_left, a), (of_right, b) = (pd.factorize(side["_text"].to_pandas()) for side in (left, right))
    a, b = Texts(list(a), alphabet), Texts(list(b), alphabet)
    here, there = (pd.DataFrame({"block": side["_blk"].to_pandas(), text: texts, row: np.arange(len(texts))})
                   for side, text, texts, row in ((left, "i", of_left, "l"), (right, "j", of_right, "r")))
    if len(set(here["block"]) | set(there["block"])) == 1:
        i, j, d = nearest_pairs(a, b)
        yield (here.merge(pd.DataFrame({"i": i, "j": j, "d": d}), on="i").merge(there, on="j"))[["l", "r", "d"]]
        return
    sizes = here["block"].map(there["block"].value_counts()).fillna(0).cumsum()
    for _, some in here.groupby(sizes // PAIRS_AT_ONCE):
        pairs = some.merge(there, on="block")
        pairs["d"] = distances(a, b, pairs["i"].to_numpy(), pairs["j"].to_numpy())
        yield pairs[pairs["d"] == pairs.groupby("l")["d"].transform("min")][["l", "r", "d"]]


def unique_right_links(pairs: DataFrame, right_key: str = "yelp_id") -> DataFrame:
    """Candidate links whose business is claimed by exactly one pair."""
    return keep_unique(pairs, right_key).select(*pairs.columns)


def one_to_one(pairs: DataFrame, left_key: str = "lv_id", right_key: str = "yelp_id") -> DataFrame:
    """Keep left keys that occur once, then right keys that occur once among the survivors.

    The order matters: pairs (a,x) (a,y) (b,y) give (b,y).  A pair present twice
    removes itself.
    """
    return keep_unique(keep_unique(pairs, left_key), right_key).select(left_key, right_key)
