"""Packing by power-of-two decomposition.

A document of 13 tokens becomes pieces of 8, 4 and 1.  Each piece is a training
sequence of its own, so no sequence crosses documents and none is padded.
Equal lengths form a bucket, from which batches are drawn.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_texts, table

END = 1
LONE_MARK = re.compile(rb"(?<=[a-z])([.,]) ")


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that ignore case and white space.

    Words are remembered, up to ``cache`` of them, which saves most of the work.
    New words are encoded in one go.
    """

    def __init__(self, path: str, parting: str = "<|endoftext|>", cache: int = 400_000):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.parting, self.parting_id = parting, self.tokenizer.token_to_id(parting)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.cache = cache
        self.known: dict[bytes, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _keep(self, words: list[bytes], ids: np.ndarray, ends: list[int], gap: int) -> None:
        raw, first = ids.tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self.known[word] = raw[4 * first:4 * end]
            first = end + gap

    def _learn(self, words: list[bytes]) -> None:
        ids = self.encode(self.parting.join([w.decode() for w in words]))
        self._keep(words, ids, [*np.flatnonzero(ids == self.parting_id).tolist(), len(ids)], 1)

    def _learn_letters(self, words: list[bytes]) -> None:
        """Words of letters alone have one word end each, so a space parts them well enough."""
        ids = self.encode(b" ".join(words).decode())
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(words):
            self._keep(words, ids, ends.tolist(), 0)
        else:  # some letter turns into several characters in lower case
            self._learn(words)

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if "<|" in text:  # may hold special tokens, which case and neighbours matter to
            return self.encode(text).tobytes()
        # A full stop or comma between a letter and a space is a token of its own.
        plain = LONE_MARK.sub(rb" \1 ", text.encode("utf-8", "replace").lower().replace(b"\n", b" "))
        words = plain.split(b" ")
        if len(self.known) > self.cache:
            self.known.clear()
        found = []
        for start in range(0, len(words), self.cache):
            part = words[start:start + self.cache]
            new = list(set(part).difference(self.known))
            letters = [w for w in new if w.decode().isalpha()]
            for words_of, learn in ((letters, self._learn_letters), (list(set(new).difference(letters)), self._learn)):
                if words_of:
                    learn(words_of)
            found += map(self.known.__getitem__, part)
        return b"".join(found)


def binary_lengths(total: int, longest: int) -> list[int]:
    """``total`` as pieces of ``longest`` and then of smaller powers of two, each at most once."""
    return [longest] * (total // longest) + [1 << i for i in range(longest.bit_length() - 2, -1, -1)
                                             if (total % longest) >> i & 1]


def shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, which keeps its words from task to task.

    Spark unpickles this module's functions anew for each task, so the tokenizer
    lives in a module of its own.  A worker holds one at a time.
    """
    kept = sys.modules.setdefault("platewatch_worker", ModuleType("platewatch_worker"))
    if getattr(kept, "path", None) != path:
        kept.tokenizer, kept.path = WordTokenizer(path), path
    return kept.tokenizer


def splitter(tokenizer_path: str, longest: int):
    tokenize = shared_tokenizer(tokenizer_path)
    end = np.array([END], "<u4").tobytes()

    def split(texts: list[str | None]) -> list:
        rows, starts, lengths, checks, totals, values, offsets = [], [], [], [], [], [], [0]
        for row, text in enumerate(texts):
            ids = tokenize(text or "") + end
            values.append(ids)
            total, start = len(ids) // 4, 0
            for length in binary_lengths(total, longest):
                rows.append(row)
                starts.append(start)
                lengths.append(length)
                checks.append(zlib.crc32(ids[4 * start:4 * (start + length)]))
                totals.append(total)
                start += length
                offsets.append(offsets[-1] + length)
        ids = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(values))])
        return [rows, starts, lengths, checks, totals, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)]
    return split


def pack(documents: DataFrame, keep: list[str], tokenizer_path: str, text_col: str = "text",
         longest: int = 2048) -> DataFrame:
    """One row per piece: ``keep``, its place in the document, ``sequence_id``, ``offset`` and the ``ids``.

    ``longest`` must be a power of two.  A document is its token ids and an end
    token; a null text is empty and gives the end token alone.  ``length`` is
    the bucket: ``write.partitionBy("length")`` stores equal lengths together.
    ``ids_crc32`` lets a reader check a piece.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    fields = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids array<int>"
    pieces = map_texts(documents, text_col, keep, fields, lambda: splitter(tokenizer_path, longest), explode=True)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def packing_job(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every token of every document goes, in sequences of at most 2048 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(table(spark, folder, "documents"), ["doc_id"], path)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
