from collections import defaultdict

import pytest

from sparkmine.plans import wire as W
from tests import wire_brute_force as ref


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_records_and_bodies(spark, base):
    recs, truncated = ref.records(base)
    got = sorted(tuple(r) for r in W.wire_records(spark, base).collect())
    assert got == sorted(recs)
    bodies = sorted((p, n, i, ref.body(r)) for p, n, i, r, _ in recs)
    assert sorted(tuple(r) for r in W.wire_bodies(spark, base).collect()) == bodies
    from sparkmine.sources.wire import split_records

    _, bad = split_records(W.wire_files(spark, base))
    assert sorted(r.path for r in bad.collect()) == sorted(truncated)


def test_shingles_vocabulary_incidence_postings(spark, base):
    sets = ref.shingle_sets(base)
    got = defaultdict(set)
    for r in W.wire_shingles(spark, base).collect():
        got[r.doc_id].add(r.shingle)
    assert dict(got) == {d: s for d, s in sets.items() if s}
    vocab = sorted(set().union(*sets.values()))
    df = {s: sum(1 for ss in sets.values() if s in ss) for s in vocab}
    v = {r.shingle: (r.shingle_id, r.n_docs) for r in W.wire_shingle_vocabulary(spark, base).collect()}
    assert v == {s: (i, df[s]) for i, s in enumerate(vocab)}
    ids = {s: i for i, s in enumerate(vocab)}
    inc = {(r.doc_id, r.shingle_id) for r in W.wire_shingle_incidence(spark, base).collect()}
    assert inc == {(d, ids[s]) for d, ss in sets.items() for s in ss}
    post = {r.shingle_id: (r.n_docs, list(r.doc_ids)) for r in W.wire_shingle_postings(spark, base).collect()}
    assert post == {ids[s]: (df[s], sorted(d for d, ss in sets.items() if s in ss)) for s in vocab}


def test_signatures_buckets_report(spark, base):
    sigs = ref.signatures(ref.shingle_sets(base))
    got = {r.doc_id: list(r.signature) for r in W.wire_minhash_signatures(spark, base).collect()}
    assert got == sigs
    buckets = defaultdict(list)
    for d, s in sigs.items():
        for band, start in enumerate(range(0, 5, 2)):
            buckets[(band, tuple(s[start:start + 2]))].append(d)
    got_b = {(r.band, tuple(r.bucket)): (r.n_docs, list(r.doc_ids)) for r in W.wire_lsh_buckets(spark, base).collect()}
    assert got_b == {k: (len(v), sorted(v)) for k, v in buckets.items()}
    lines = {(b, f"Band: {b}, Hash: {'-'.join(map(str, k))}, Document Id ({len(v)}): {', '.join(map(str, sorted(v)))}")
             for (b, k), v in buckets.items()}
    assert {(r.band, r.line) for r in W.wire_bucket_report(spark, base).collect()} == lines


def test_candidate_pairs(spark, base):
    sets = ref.shingle_sets(base)
    sigs = ref.signatures(sets)
    shared = defaultdict(int)
    docs = sorted(sigs)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            n = sum(sigs[a][s:s + 2] == sigs[b][s:s + 2] for s in range(0, 5, 2))
            if n:
                shared[(a, b)] = n
    got = {(r.doc_a, r.doc_b): (r.n_bands, r.jaccard) for r in W.wire_candidate_pairs(spark, base).collect()}
    assert set(got) == set(shared)
    for k, (n, j) in got.items():
        assert n == shared[k] and abs(j - ref.jaccard(sets[k[0]], sets[k[1]])) < 1e-12


def test_similar_pairs_exact_and_approx_and_clusters(spark, base):
    sets = ref.shingle_sets(base)
    exp = ref.similar_pairs(sets)
    got = {(r.doc_a, r.doc_b): (r.jaccard, r.n_common) for r in W.wire_similar_pairs(spark, base).collect()}
    assert set(got) == set(exp)
    for k, (j, n) in got.items():
        assert n == exp[k][1] and abs(j - exp[k][0]) < 1e-12
    approx = {(r.doc_a, r.doc_b): r.jaccard for r in W.wire_similar_pairs_approx(spark, base).collect()}
    assert set(approx) <= set(exp)
    high = [k for k, (j, _) in exp.items() if j >= 0.9]
    assert not high or sum(k in approx for k in high) / len(high) >= 0.95
    assert not exp or len(approx) / len(exp) >= 0.85
    clusters = ref.clusters(sets, exp)
    got_c = {r.doc_id: (r.cluster_id, r.cluster_size) for r in W.wire_duplicate_clusters(spark, base).collect()}
    assert got_c == clusters


def test_exact_duplicate_bodies(spark, base):
    recs, _ = ref.records(base)
    by_body = defaultdict(set)
    for _, _, nid, rec, _ in recs:
        b = ref.body(rec)
        if b is not None and nid is not None:
            by_body[b].add(nid)
    exp = {min(v): (len(v), sorted(v)) for v in by_body.values() if len(v) >= 2}
    got = {r.first_doc: (r.n_docs, list(r.doc_ids)) for r in W.wire_exact_duplicate_bodies(spark, base).collect()}
    assert got == exp


def test_similar_pairs_with_copies_and_small_sets(spark):
    from sparkmine.operators.setsim import similar_pairs

    # made-up token sets: three copies, a near copy, tiny and empty-ish sets
    docs = {1: "a b c d e", 2: "a b c d e", 3: "a b c d e", 4: "a b c d e f", 5: "x", 6: "x", 7: "x y", 8: "p q r s t u v w x y"}
    rows = [(d, t) for d, s in docs.items() for t in set(s.split())]
    df = spark.createDataFrame(rows, "doc_id long, shingle string")
    got = {(r.doc_a, r.doc_b): r.n_common for r in similar_pairs(df, 0.8).collect()}
    sets = {d: set(s.split()) for d, s in docs.items()}
    exp = {(a, b): len(sets[a] & sets[b]) for a in docs for b in docs
           if a < b and len(sets[a] & sets[b]) * 5 >= len(sets[a] | sets[b]) * 4}
    assert got == exp


def test_stated_banding_recall():
    assert W.banding_recall(0.8) >= 0.99 and W.banding_recall(0.9) >= 0.9999 and W.banding_recall(0.3) < 0.005


def test_every_invalid_byte_counts(spark):
    # made-up damage: lone, cut-off, overlong and surrogate sequences, beside good characters and a genuine U+FFFD
    bodies = [b"\xff\xfe", "é漢😀�".encode(), b"\xe2\x82 x", b"\xc0\xaf\xed\xa0\x80", b"\xf0\x9f\x98", "é".encode() + b"\xa9", b"\x80" * 3 + "漢".encode(), b""]
    content = b"".join(b"<REUTERS NEWID=\"1\">" + b + b"</REUTERS>" for b in bodies) + b"<REUTERS \xff"
    from sparkmine.sources.wire import files_with_bad_bytes, split_records

    files = spark.createDataFrame([("a", bytearray(content)), ("b", bytearray("�".encode()))], "path string, content binary")
    good, cut_off = split_records(files)
    for row, raw in zip(good.orderBy("record_no").collect(), bodies, strict=True):
        text, escaped = ref.decode(b"<REUTERS NEWID=\"1\">" + raw + b"</REUTERS>")
        assert (row.record, row.n_bad_bytes) == (text, sum("\udc80" <= c <= "\udcff" for c in escaped))
    assert cut_off.first().record == "<REUTERS �"
    assert [tuple(r) for r in files_with_bad_bytes(files).collect()] == [("a", 2 + 2 + 5 + 3 + 1 + 3 + 1)]
