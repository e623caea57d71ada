"""Searches over all rows against plain versions that score everything."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopstream.llm import negatives, ranking, top_k

VECTORS = "vec_id long, embedding array<float>, label int, score int"
ODD = [
    (9000, None, 1),
    (9100, [], 1),
    (9200, [float("nan")] * 6, 1),
    (9300, [float("inf")] + [0.0] * 5, 1),
    (9400, [None] + [0.5] * 5, 1),
    (None, [0.5] * 6, 1),
    (9500, [0.25, 0.5], 1),  # of another length than the others
    (9600, [0.0] * 6, 2),
    (9700, [1.0] * 6, None),
]


def vectors(spark, n, seed, dims=6):
    """Clustered vectors with copies, two of them whole rows, and odd ones."""
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 0.4) for _ in range(dims)] for _ in range(4)]
    rows = []
    for i in range(n):
        centre = centres[i % 4]
        row = rows[-1][1] if i % 9 == 8 else [x + pick.gauss(0, 0.2) for x in centre]
        rows.append((i, row, (i % 4 + (pick.random() < 0.5)) % 4))
    rows += rows[:1] + rows[50:51] + ODD
    return rows, spark.createDataFrame([(*row, 0) for row in rows], VECTORS)


def usable(rows, labelled=False):
    """Whole-number vectors of the rows that take part."""
    ok = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    float32 = lambda x: __import__("struct").unpack("f", __import__("struct").pack("f", x))[0]
    return [(key, [math.floor(256 * float32(x)) for x in v], label) for key, v, label in rows if key is not None and ok(v) and (label is not None or not labelled)]


def others(held, place):
    """Score and key of all other rows of the same length, the best first."""
    query = held[place][1]
    found = [(-sum(a * b for a, b in zip(query, v)), key, label) for i, (key, v, label) in enumerate(held) if i != place and len(v) == len(query)]
    return sorted(found)


@pytest.mark.parametrize("block", [1 << 19, 300])
def test_top_matches_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr("shopstream.llm.vectors.BLOCK_COMPONENTS", block)
    rows, df = vectors(spark, 400, 1)
    held = usable(rows)
    want = Counter((held[i][0], rank, key, -score) for i in range(len(held)) if held[i][0] % 50 == 0 for rank, (score, key, _) in enumerate(others(held, i)[:5], 1))
    got = Counter(tuple(r) for r in top_k.top_matches(df, F.col("vec_id") % 50 == 0).collect())
    assert got == want


def test_threshold_search_stops_early():
    import numpy as np

    values = np.random.default_rng(1).normal(size=(5000, 3))
    lists = top_k.SortedLists(values)
    query = np.array([1.0, 0.0, -0.2])
    places, scores = lists.search(query, 5)
    assert len(places) < 2500
    assert sorted(scores)[-5:] == pytest.approx(sorted(values @ query)[-5:])


@pytest.mark.parametrize("block", [1 << 19, 300])
def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr("shopstream.llm.vectors.BLOCK_COMPONENTS", block)
    rows, df = vectors(spark, 400, 2)
    held = usable(rows, labelled=True)
    want = Counter()
    for i, (anchor, _, label) in enumerate(held):
        if anchor % 100 == 0:
            ranked = others(held, i)
            for score, positive, _ in [x for x in ranked if x[2] == label][:5]:
                near = [x for x in ranked if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score]
                want.update((anchor, positive, rank, key, -score, -s) for rank, (s, key, _) in enumerate(near[:5], 1))
    got = Counter(tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 100 == 0).collect())
    assert len(want) > 20 and got == want


def test_vertical_scan_drops_candidates_early():
    import numpy as np

    values = np.random.default_rng(1).normal(size=(2000, 24)).round(2)
    anchor = np.where(np.arange(24) < 16, 5.0, 0.01)
    block = negatives.VerticalBlock(values)
    sizes = []
    best = negatives.among_best(5)
    places, scores = block.scan(anchor, np.ones(2000, bool), lambda low, high: sizes.append(len(low)) or best(low, high))
    assert sizes[1] < 200
    assert sorted(scores)[-5:] == pytest.approx(sorted(values @ anchor)[-5:])


def test_empty_vector_tables(spark):
    _, df = vectors(spark, 1, 1)
    for rows in (df.limit(0), df.filter("vec_id = 9000")):
        assert top_k.top_matches(rows, F.col("vec_id") >= 0).count() == 0
        assert negatives.hard_negatives(rows, F.col("vec_id") >= 0).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(documents, items, most=50):
    split = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
    counted = [(key, Counter(split(text))) for key, text in documents]
    counted = [(key, terms) for key, terms in counted if terms]
    n, length = len(counted), sum(sum(terms.values()) for _, terms in counted)
    having = Counter(t for _, terms in counted for t in terms)
    out = []
    for item, text in sorted(set(items), key=repr):
        scored = []
        for key, terms in counted:
            m = 50 + 50 * sum(terms.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 20 * m)) for t in set(split(text)) if t in terms)
            if score > 0 and key is not None:
                scored.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:most], 1)]
    return Counter(out)


@pytest.mark.parametrize("block", [1 << 21, 2000])
def test_ranking_equals_scoring_every_document(spark, documents, monkeypatch, block):
    monkeypatch.setattr(ranking, "BLOCK_POSTINGS", block)
    pick = random.Random(3)
    words = [a + b for a in ("ka", "LO", "mi", "Ñu", "r3", "so") for b in ("ba", "dé", "fa", "", "in")]
    prose = lambda n: pick.choice([" ", ", ", "\n"]).join(pick.choices(words, weights=range(1, 31), k=n))
    rows = [(i, prose(pick.randint(1, 90))) for i in range(600)]
    rows += [rows[5], (700, rows[5][1]), (None, prose(20)), (701, None), (702, ""), (703, "?! --"), (704, prose(30_000))]
    items = [(i, prose(n)) for i, n in enumerate((1, 5, 30, 60))] + [(8, None), (9, ""), (10, "unknownword"), (11, "kaba"), (11, "kaba"), (11, "kafa"), (None, "kaba")]
    table = spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, row int")
    got = ranking.rank_documents(documents(rows), table).collect()
    assert Counter(tuple(r) for r in got) == plain_ranking(rows, items)


def test_accumulators_stop_before_common_terms():
    import numpy as np
    import pyarrow as pa

    # One rare strong term in ten documents, and a weak one in all.
    terms = [[1, 2] if i < 10 else [2] for i in range(1000)]
    table = pa.table({"terms": terms, "times": [[1] * len(t) for t in terms], "damping": [100] * 1000})
    places, scores = ranking.InvertedBlock(table, np.array([1, 2])).rank(np.array([0, 1]), np.array([4000, 10]), 5)
    assert places.tolist() == list(range(10)) and len(set(scores)) == 1


def test_ranking_of_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranking.rank_documents(documents([]), items).count() == 0
    assert ranking.rank_documents(documents([(1, "a b")]), items.limit(0)).count() == 0
    assert defaultdict(int, {r.item_id: r.id for r in ranking.rank_documents(documents([(7, "A")]), items).collect()}) == {1: 7}
