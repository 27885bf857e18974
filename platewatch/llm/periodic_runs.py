"""Passages that repeat themselves with a period, found by block convolution.

At every scale ``B`` (a power of two) a text is cut into blocks of ``B`` words.
For each block, one number-theoretic transform gives the sums of squared
differences to the words that follow at distances from ``B`` to ``2 B - 1``.  A
sum of zero is an equal copy, and its distance a possible period.  Comparing
words in both directions from there gives the whole run.

A run of four periods or more holds at least two neighbouring blocks that
reappear one period later, so none is missed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_texts

PRIME, ROOT = 998_244_353, 3  # 119 * 2^23 + 1 and a generator, for transforms of up to 2^23 words
AT_ONCE = 1 << 18  # words transformed together
FIELDS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers from 0 to ``count - 1``, modulo the prime."""
    found = np.ones(1, np.int64)
    while len(found) < count:
        found = np.concatenate([found, found * pow(base, len(found), PRIME) % PRIME])
    return found[:count]


@lru_cache(64)
def twiddles(size: int, inverse: bool) -> np.ndarray:
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    return powers(pow(root, -1, PRIME) if inverse else root, size // 2)


def transformed(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    count, size = rows.shape
    width = size
    while width > 1:
        halves = rows.reshape(count, -1, 2, width // 2)
        low, high = halves[:, :, 0], halves[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME * twiddles(width, False) % PRIME], 2)
        width //= 2
    return rows.reshape(count, size)


def restored(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``transformed``."""
    count, size = rows.shape
    width = 2
    while width <= size:
        halves = rows.reshape(count, -1, 2, width // 2)
        low, high = halves[:, :, 0], halves[:, :, 1] * twiddles(width, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME], 2)
        width *= 2
    return rows.reshape(count, size) * pow(size, -1, PRIME) % PRIME


def equal_copies(words: np.ndarray, starts: np.ndarray, block: int) -> np.ndarray:
    """For each start, whether its block reappears at the distances ``block`` to ``2 * block - 1``.

    ``words`` are numbers from 1 and end in at least ``3 * block`` zeros.  A sum that
    is a multiple of the prime without being zero passes for one.
    """
    found = np.empty((len(starts), block), bool)
    squares = np.concatenate([[0], np.cumsum(words * words % PRIME)])
    for first in range(0, len(starts), step := max(1, AT_ONCE // (2 * block))):
        at = starts[first:first + step, None]
        own = np.zeros((len(at), 2 * block), np.int64)
        own[:, :block] = words[at + np.arange(block)][:, ::-1]  # reversed, so that the product correlates
        after = words[at + np.arange(block, 3 * block)]
        common = restored(transformed(own) * transformed(after) % PRIME)[:, block - 1:2 * block - 1]
        shift = at + np.arange(block, 2 * block)
        total = (squares[at + block] - squares[at]) + (squares[shift + block] - squares[shift])
        found[first:first + step] = (total - 2 * common) % PRIME == 0
    return found


def agreeing(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words on from ``at``, in the direction of ``step``, equal the word one ``period`` later."""
    count, width = 0, 64
    room = len(words) - period - at if step > 0 else at + 1
    while count < room:
        width = min(width, room - count)
        low = at + count if step > 0 else at - count - width + 1
        differ = words[low:low + width] != words[low + period:low + period + width]
        if differ.any():
            return count + int(np.argmax(differ[::step]))
        count += width
        width *= 2
    return count


def periodic_runs(words: np.ndarray, times: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start, then period.

    A run can't be extended either way and has at least ``shortest`` words and
    ``times`` (four or more) periods.  ``words`` are numbers from 1.
    """
    if times < 4:
        raise ValueError("runs of fewer than four periods may hold no two whole blocks")
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n)  # how far on each word occurs next
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs: dict[tuple[int, int], int] = {}
    covered = np.zeros(n, np.int64)  # the furthest end of the runs found at smaller scales that begin here or before
    padded, block = words, 1
    while times * block <= n:
        if len(again):
            # Only a block all of whose words occur again within two blocks' length can have a copy there.
            starts = block * np.flatnonzero(again < 2 * block)
        if len(starts) > 1:
            if len(padded) < n + 4 * block:
                padded = np.concatenate([words, np.zeros(8 * block, np.int64)])
            copies = equal_copies(padded, starts, block)
            # Of neighbouring blocks with a copy at one distance the first stands for all; a run has at least two.
            next_to = np.diff(starts) == block
            first, second = copies.copy(), np.zeros_like(copies)
            first[1:] &= ~(copies[:-1] & next_to[:, None])
            second[:-1] = copies[1:] & next_to[:, None]
            of, distance = np.nonzero(first & second)
            seeds = starts[of]
            # What lies inside a run of a smaller period has that period, not this one.
            new = covered[seeds] < seeds + 2 * block + distance
            ends: list[tuple[int, int]] = []
            for at, period in zip(seeds[new].tolist(), (block + distance[new]).tolist(), strict=True):
                start = at - agreeing(words, at - 1, period, -1)
                end = at + agreeing(words, at, period, 1) + period
                if end - start >= max(shortest, times * period) and (start, end) not in runs:
                    runs[start, end] = period
                    ends.append((start, end))
            for start, end in ends:
                covered[start] = max(covered[start], end)
            if ends:
                covered = np.maximum.accumulate(covered)
        block *= 2
        again = again[:len(again) // 2 * 2].reshape(-1, 2).max(1)
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def collapser(times: int, shortest: int):
    """A function from texts to their runs and to the texts with each run cut down to its first period."""
    def collapse(texts: list[str | None]) -> list[list]:
        found: list[list] = [[], []]
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()  # bytes part at ASCII white space only
            number: dict[bytes, int] = {}
            runs = periodic_runs(np.array([number.setdefault(w, len(number) + 1) for w in words], np.int64), times, shortest)
            change = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                change[start + period] += 1
                change[start + length] -= 1
            kept = np.cumsum(change[:-1]) == 0
            found[0].append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            found[1].append(b" ".join([w for w, k in zip(words, kept.tolist(), strict=True) if k]).decode())
        return found
    return collapse


def collapse_runs(documents: DataFrame, keep: list[str], text_col: str = "text", times: int = 4,
                  shortest: int = 6) -> DataFrame:
    """Columns ``keep`` beside ``runs`` and ``collapsed``, the text without the repeats.

    A run is a stretch of words that repeats with its smallest ``period`` at
    least ``times`` times, is at least ``shortest`` words long, and can't be
    extended.  ``start`` counts words from 0.  Only ASCII white space parts
    words.  ``collapsed`` joins the words that no run holds after its first
    period by single spaces.  Null, empty and blank texts have no runs and an
    empty ``collapsed``; repeated rows repeat, and an empty table gives an empty
    result.  A text is worked on as a whole, in memory that grows with its length.
    """
    return map_texts(documents, text_col, keep, FIELDS, lambda: collapser(times, shortest))


def run_summary(documents: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep``, the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smaller period.
    ``exponent_milli`` is a thousand times its length in periods, rounded down.
    """
    ahead = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("minus_start"),
                                                   (-r["period"]).alias("minus_period")))
    longest = collapse_runs(documents, keep, text_col).withColumn("longest", F.array_max(ahead))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.minus_period")
    return longest.select(
        *keep, F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.minus_start")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
