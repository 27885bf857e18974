"""Periodic runs against brute force on made-up words."""

import random

import numpy as np
import pytest

from platewatch.llm import periodic_runs


def brute_force(words, times, shortest):
    n, found = len(words), {}
    for period in range(1, n // times + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(shortest, times * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng, size, letters):
    words = []
    while len(words) < size:
        part = [rng.randint(1, letters) for _ in range(rng.randrange(1, 20))]
        words += (part * rng.randrange(1, 9))[:rng.randrange(1, 120)]
    return words[:size]


@pytest.mark.parametrize("times, shortest", [(4, 6), (5, 1)])
def test_runs_equal_brute_force(times, shortest):
    rng = random.Random(times)
    for _ in range(600):
        words = repetitive(rng, rng.randrange(150), rng.choice([1, 2, 3, 5]))
        found = periodic_runs.periodic_runs(np.array(words, np.int64), times, shortest)
        assert found == brute_force(words, times, shortest)


def test_fewer_periods_are_refused():
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(np.ones(9, np.int64), times=3)


def test_collapsed_texts(spark):
    long = " ".join(f"w{i % 3000}" for i in range(30_000))
    texts = {1: None, 2: "", 3: " \n ", 4: "a b a b\ta b  a b c", 5: "no no no no no", 6: "x " * 9 + "😀", 7: long, 8: long,
             9: "a a a a"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs, ["doc_id", "runs"]).collect()}
    assert [found[i].collapsed for i in range(1, 7)] == ["", "", "", "a b c", texts[5], "x 😀"]
    assert [tuple(r) for r in found[4].runs] == [(0, 8, 2)] and not found[5].runs
    assert found[7].collapsed == found[8].collapsed == " ".join(f"w{i}" for i in range(3000))
    assert found[9].collapsed == texts[9]
    top = {r.doc_id: r for r in periodic_runs.run_summary(docs, ["doc_id"]).collect()}
    assert (top[4].n_runs, top[4].start, top[4].length, top[4].period, top[4].exponent_milli) == (1, 0, 8, 2, 4000)
    assert top[1].n_runs == 0 and top[1].start is None and top[1].runs_sha256 and top[1].collapsed_sha256
    assert periodic_runs.collapse_runs(docs.limit(0), ["doc_id"]).count() == 0
