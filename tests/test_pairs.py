import math
import random
from itertools import combinations

import pyarrow as pa
import pytest
from sparkmine.operators.setsim import candidate_set_pairs, similar_set_pairs
from sparkmine.operators.similarity import all_pairs_cosine, compare_blocks, dealt_to_blocks


@pytest.mark.parametrize("min_common", [1, 2, 6])
def test_cosine_pairs_match_brute_force(spark, min_common):
    rng = random.Random(min_common)
    # vias from rare to one that all have, and entities from one via to most of them
    rated = {e: {v: float(rng.randint(1, 5)) for v in range(30) if rng.random() < (v + 1) / 30 * (e + 1) / 40 or v == 29} for e in range(40)}
    rows = [(e, v, x) for e, values in rated.items() for v, x in values.items()]
    want = {}
    for a, b in combinations(rated, 2):
        common = rated[a].keys() & rated[b].keys()
        if len(common) >= min_common:
            sums = [sum(p[v] * q[v] for v in common) for p, q in ((rated[a], rated[b]), (rated[a], rated[a]), (rated[b], rated[b]))]
            want[a, b] = (len(common), sums[0] / math.sqrt(sums[1] * sums[2]))
    pairs = all_pairs_cosine(spark.createDataFrame(rows, "e long, v long, x double"), "e", "v", "x", min_common, block_rows=7)
    got = {(r.a, r.b): (r.n_common, r.score) for r in pairs.collect()}
    assert len(want) > 20 and got.keys() == want.keys()
    assert all(got[k][0] == n and abs(got[k][1] - score) < 1e-12 for k, (n, score) in want.items())


def test_cosine_pairs_are_counted_where_they_meet(spark):
    rows = [(e, v, 1.0 + e) for e in range(6) for v in range(e, 9)]
    pairs = all_pairs_cosine(spark.createDataFrame(rows, "e long, v long, x double"), "e", "v", "x", 5)
    assert {(r.a, r.b): r.n_common for r in pairs.collect()} == {(a, b): 9 - b for a in range(6) for b in range(a + 1, 5)}
    steps = pairs._jdf.queryExecution().executedPlan().toString()
    assert steps.index("MapGroupsInArrow") < steps.index("Exchange")  # only pairs that share enough leave the comparison


def test_compared_blocks_join_the_rows_of_an_entity():
    table = pa.table({"e": [7, 5, 7], "vs": [[1, 2], [1, 2, 3], [3]], "xs": [[1.0, 2.0], [2.0, 4.0, 6.0], [3.0]], "block": [0, 0, 0], "i": [0, 0, 0], "j": [0, 0, 0]})
    [pair] = compare_blocks(table, 3).to_pylist()
    assert (pair["a"], pair["b"], pair["n_common"]) == (5, 7, 3) and abs(pair["score"] - 1) < 1e-12
    alone = table.set_column(5, "j", pa.array([1, 1, 1]))  # the other block is empty
    assert compare_blocks(alone, 3).num_rows == 0


def test_values_go_to_the_blocks_that_have_their_via():
    batch = pa.RecordBatch.from_pydict({
        "e": [7, 5], "block": pa.array([0, 69], pa.int32()), "vs": [[1, 2], [2]], "xs": [[3.0, 4.0], [5.0]],
        "has0": [[1, 1], [1]], "has1": [[0, 1 << 5], [1 << 5]],  # via 2 is in blocks 0 and 69
    })
    rows = [r for part in dealt_to_blocks(batch, 70) for r in part.to_pylist()]
    assert [(r["e"], r["i"], r["j"], r["vs"], r["xs"]) for r in rows] == [
        (7, 0, 0, [1, 2], [3.0, 4.0]), (5, 0, 69, [2], [5.0]), (7, 0, 69, [2], [4.0]), (5, 69, 69, [2], [5.0])]


def test_sets_that_only_share_rare_shingles_are_no_candidates(spark):
    rng = random.Random(3)
    sets = {k: {f"rare{k % 2}", *rng.sample([f"w{i}" for i in range(2000)], 60)} for k in range(60)}
    for k in range(0, 60, 6):  # near copies, some of them just over the threshold and some just under
        sets[100 + k] = set(sorted(sets[k])[k // 6:]) | {f"new{k}"}
    frame = spark.createDataFrame([(k, sorted(v), len(v)) for k, v in sets.items()], "set_id long, shingles array<string>, n long")
    want = {(a, b) for a, b in combinations(sorted(sets), 2) if len(sets[a] & sets[b]) * 10 >= 8 * len(sets[a] | sets[b])}
    assert len(want) >= 8
    assert {(r.set_a, r.set_b) for r in similar_set_pairs(frame, 0.8).collect()} == want
    candidates = {(r.set_a, r.set_b) for r in candidate_set_pairs(frame, 0.8).collect()}
    assert want <= candidates and len(candidates) <= 12
