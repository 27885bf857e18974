"""Settled crowd labels against the same rounds in plain Python, and adjusted ratings against a direct solution."""

from collections import defaultdict

import numpy as np
import pytest

from platewatch.plans import judgements
from platewatch.sources.readers import read_table


def settled(rows, rounds=20):
    judged = {tuple(r) for r in rows if r[1] in (0, 1, 2)}
    of_business, of_worker = defaultdict(list), defaultdict(list)
    for business, risk, worker in judged:
        of_business[business].append((risk, worker))
        of_worker[worker].append((business, risk))
    weights, supports = dict.fromkeys(of_worker, 1.0), {}
    for turn in range(rounds + 1):
        if turn:
            for worker, said in of_worker.items():
                shared = [supports[b][r] for b, r in said if len(of_business[b]) > 1]
                weights[worker] = (1 + sum(shared)) / (1 + len(shared))
        for business, said in of_business.items():
            total = sum(weights[w] for _, w in said)
            supports[business] = [sum(weights[w] for r, w in said if r == risk) / total for risk in range(3)]
    return {b: (max(r for r in range(3) if s[r] >= max(s) - 1e-6), s, len(of_business[b])) for b, s in supports.items()}


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_settled_labels(spark, request, tables):
    labels = read_table(spark, request.getfixturevalue(tables), "crowd_labels")
    expected = settled(labels.select("yelp_id", "risk", "worker_id").collect())
    found = judgements.settle_labels(labels).collect()
    assert {r.yelp_id for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        risk, supports, count = expected[r.yelp_id]
        assert (r.risk, r.judgements) == (risk, count) and r.support == pytest.approx(supports[risk])


def test_workers_who_agree_count_more(spark):
    """Made-up judgements: a worker who often stands alone loses a tie against one who never does."""
    rows = [(f"b{i}", 0 if w != "odd" else 2, w) for i in range(6) for w in ("x", "y", "odd")]
    rows += [("tie", 0, "x"), ("tie", 2, "odd"), ("alone", 1, "odd"), ("none", 9, "x"), ("none", None, "y")]
    found = {r.yelp_id: r for r in judgements.settle_labels(
        spark.createDataFrame(rows, "yelp_id string, risk int, worker_id string")).collect()}
    assert found["tie"].risk == 0 and found["tie"].support > 0.5
    assert (found["alone"].risk, found["alone"].support) == (1, 1.0) and "none" not in found


def test_growing_tables_are_not_broadcast(spark, small, monkeypatch):
    """Each round's supports are joined by a shuffle, even where they are small enough to send to every task."""
    plans, store = [], judgements.stored

    def watched(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df, name)

    monkeypatch.setattr(judgements, "stored", watched)
    judgements.settle_labels(read_table(spark, small, "crowd_labels"), rounds=1)
    assert "strategy=merge" in plans[-1]
