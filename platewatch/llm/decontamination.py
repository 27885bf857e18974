"""Benchmark decontamination by approximate matching.

A test item may occur in a text with up to ``k`` edits.  Cut into ``k + 1``
pieces, at least one of them must then occur unchanged, so the exact hits of
the pieces give every place worth checking.  Myers' bit-parallel distance
decides there.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_texts, table


#: A letter or digit of a script that parts words by spaces; Thai, Lao, Burmese, Khmer, Chinese and Japanese don't.
SPACED = re.compile(r"(?![\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff])[^\W_]")


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


class Positions(dict):
    """For every character the bits of its places in an item; ``ends`` are places for anything but a letter or digit."""

    def __init__(self, ends: int):
        self.ends = ends

    def __missing__(self, character: str) -> int:
        found = self[character] = 0 if SPACED.match(character) else self.ends
        return found


class Item:
    """A test item prepared for Myers' algorithm.

    An end that is a letter or digit is followed (or preceded) by a place for
    any other character, so that ending inside a longer word costs an edit.
    """

    def __init__(self, text: str, edits: int):
        self.edits = edits
        self.before, self.after = (int(bool(SPACED.match(c))) for c in (text[0], text[-1]))
        self.size = self.before + len(text) + self.after
        self.at = Positions(self.before | self.after << (self.size - 1))
        for i, c in enumerate(text, self.before):
            self.at[c] |= 1 << i
        cuts = [i * len(text) // (edits + 1) for i in range(edits + 2)]
        self.pieces = [(self.before + a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    def nearest(self, window: str) -> tuple[int, int]:
        """The least distance from the item to any part of the window, and where that part ends."""
        full, top = (1 << self.size) - 1, 1 << (self.size - 1)
        plus, minus, distance = full, 0, self.size
        best, end, at = self.size, 0, self.at
        for i, c in enumerate(window, 1):
            equal = at[c]
            vertical = equal | minus
            horizontal = (((equal & plus) + plus) ^ plus) | equal
            up, down = minus | (full & ~(horizontal | plus)), plus & horizontal
            if up & top:
                distance += 1
            elif down & top:
                distance -= 1
                if distance < best:
                    best, end = distance, i
            up, down = (up << 1) & full, (down << 1) & full
            plus, minus = down | (full & ~(vertical | up)), up & vertical
        return best, end


def matcher(items: list[tuple[int | None, str]], tolerance: float):
    """A function from texts to the items they hold: row numbers, item ids, distances and end positions."""
    prepared, pieces = [], defaultdict(list)
    for n, (_, text) in enumerate(items):
        prepared.append(item := Item(text, int(len(text) * tolerance)))
        for offset, piece in item.pieces:
            pieces[piece].append((n, offset))
    automaton = ahocorasick.Automaton()
    for piece, users in pieces.items():
        automaton.add_word(piece, (len(piece), users))
    if pieces:
        automaton.make_automaton()

    def search(text: str) -> dict[int, tuple[int, int]]:
        """The closest occurrence of each item in a text with a space at both ends."""
        found: dict[int, tuple[int, int]] = {}
        checked = set()
        for last, (size, users) in automaton.iter(text) if pieces else ():
            for n, offset in users:
                item = prepared[n]
                # Hits whose items would start within one budget of each other share a window.
                group = (last + 1 - size - offset) // (item.edits + 1)
                if (n, group) in checked or found.get(n, (1,))[0] == 0:
                    continue
                checked.add((n, group))
                start = group * (item.edits + 1)
                begin = max(0, start - item.edits)
                distance, end = item.nearest(text[begin:max(0, start + item.size + 2 * item.edits)])
                if distance <= item.edits and distance < found.get(n, (item.size,))[0]:
                    found[n] = (distance, begin + end - item.after - 1)
        return found

    def run(texts: list[str | None]) -> list[list]:
        rows = [(row, items[n][0], d, e) for row, t in enumerate(texts) for n, (d, e) in search(f" {normalised(t)} ").items()]
        return [list(c) for c in zip(*rows, strict=True)] or [[], [], [], []]
    return run


def find_items(documents: DataFrame, benchmark: DataFrame, keep: list[str], text_col: str = "text",
               item_col: str = "item_id", item_text: str = "text", tolerance: float = 0.08,
               block_chars: int = 4_000_000) -> DataFrame:
    """One row per document and test item that it holds: ``keep``, ``item_id``, ``distance`` and ``end``.

    Case and white space don't matter.  An item may differ by ``tolerance``
    times its length in edits, rounded down, whatever its length.  Each end that
    falls inside a longer word counts as an edit.  Null and blank
    items never count.  Items with a null id, or with one id and different
    texts, are each searched for and reported.
    ``end`` is the position after the closest occurrence in the normalised text.
    The benchmark is searched in blocks of about ``block_chars`` characters, so
    neither the driver nor a task holds more than that; each block reads the documents once.
    """
    items = benchmark.where(F.trim(item_text) != "").select(F.col(item_col).alias("i"), F.col(item_text).alias("t"))
    size = items.agg(F.sum(F.length("t"))).first()[0] or 0
    blocks = int(size // block_chars) + 1
    found = None
    for n in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == n).distinct().toArrow().to_pylist()
        block = [(r["i"], t) for r in rows if (t := normalised(r["t"]))]
        part = map_texts(documents, text_col, keep, "item_id bigint, distance int, end bigint",
                         lambda block=block: matcher(block, tolerance), explode=True)
        found = part if found is None else found.unionByName(part)
    return found


def contamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its distance."""
    return find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"), ["doc_id"])
