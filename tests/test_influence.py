"""Influence by mentions against the solution of its linear equations."""

import os
import re

import numpy as np
import pytest

from driftwood.operators.influence import mention_influence
from tests.conftest import data_root


def solved(tweets):
    """(mentioned_by, influence) per account, from the equations with the share of silent accounts written out."""
    counts, names = {}, set()
    for _, user, text in sorted(set(tweets), key=repr):
        user, said = user.lower(), {m.lower() for m in re.findall("@([A-Za-z0-9_]+)", text or "")}
        names |= {user} | said
        for other in said - {user}:
            counts[user, other] = counts.get((user, other), 0) + 1
    place = {name: i for i, name in enumerate(sorted(names))}
    w = np.zeros((len(place), len(place)))
    for (a, b), n in counts.items():
        w[place[b], place[a]] = n
    sums = w.sum(0)
    flow = np.where(sums > 0, w / np.where(sums > 0, sums, 1), 1 / len(place))
    x = np.linalg.solve(np.eye(len(place)) - 0.85 * flow, np.full(len(place), 0.15 / len(place)))
    return {name: ((w[i] > 0).sum(), x[i]) for name, i in place.items()}


@pytest.mark.parametrize("tweets", [
    # made-up tweets: a ring, mentions of oneself, repeats, silent and unknown accounts
    [("1", "Ann", "@bob and @BOB, @cy!"), ("2", "bob", "@Cy @ann"), ("2", "bob", "@Cy @ann"), ("3", "CY", "@cy @ann_1"),
     ("4", "dee", None), ("5", "eve", "no@one @ @\u00e9"), ("6", "bob", "@ann")],
    [("1", "solo", "hello")], None])
def test_influence_solves_its_equations(spark, tweets):
    table = (spark.read.parquet(os.path.join(data_root(), "sf0.001", "tweets.parquet")) if tweets is None
             else spark.createDataFrame(tweets, "tweet_id string, user_name string, tweet string"))
    want = solved([tuple(r) for r in table.select("tweet_id", "user_name", "tweet").collect()])
    got = {r["account"]: (r["mentioned_by"], r["influence"]) for r in mention_influence(table).collect()}
    assert got.keys() == want.keys()
    assert sum(v for _, v in got.values()) == pytest.approx(1)
    for name, (by, value) in want.items():
        assert got[name] == (by, pytest.approx(value, rel=1e-3))
