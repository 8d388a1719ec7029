"""Periodic runs against a search of every stretch."""

import hashlib
import re

import numpy as np
import pytest

from cartwheel.llm import periodic_runs


def all_runs(words):
    """Every run by its definition: maximal stretches per lag, smallest period first."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > start and end + lag - start >= max(24, 3 * lag):
                found.setdefault((start, end + lag), lag)
            start = end + 1
    return sorted((a, b - a, lag) for (a, b), lag in found.items())


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    prose = lambda n, kinds: [f"w{k}" for k in rng.integers(0, kinds, n)]
    out = [None, "", " \n", "a " * 23, "a " * 24, "a b c " * 8, " ".join(["a b c"] * 9) + " a", "a " * 30 + "b " * 40]
    for i in range(120):
        period = prose(int(rng.integers(1, 40)), 500 if i % 2 else 3)
        block = (period * 12)[:int(len(period) * rng.uniform(2.5, 9))]
        if i % 5 == 0:      # runs inside the period of a longer run
            block = (["x"] * 30 + prose(20, 50)) * 4
        out.append("\t ".join(prose(int(rng.integers(0, 60)), 900) + block + prose(int(rng.integers(0, 60)), 4)))
    out.append(" ".join(prose(5_000, 4) + prose(900, 90) * 4))
    return out


def test_runs_equal_a_search_of_every_stretch(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a " * 40, None), (5, texts[5], "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    want = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        want[i] = runs, " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert sum(len(runs) for runs, _ in want.values()) > 100
    for r in got:
        assert ([tuple(run) for run in r["runs"]], r["text"]) == want[r["doc_id"]], r["doc_id"]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    text = "x " * 24 + "a b " * 24 + "end"
    docs = spark.createDataFrame([(1, text), (2, "plain"), (3, None)], "doc_id bigint, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in periodic_runs.run_digests(docs).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1] == (2, 0, 24, 1, 24000, digest("0,24,1\n24,48,2\n"), digest("x a b end"))      # of equal ratios the first
    assert got[2] == (0, None, None, None, None, digest(""), digest("plain"))
    assert got[3] == (0, None, None, None, None, digest(""), digest(""))


def test_long_texts_of_few_words():
    same = np.full(60_000, 7, dtype=np.uint64)
    assert periodic_runs.scan_lags(same) == [(0, 60_000, 1)]
