"""The training-data operators on small made-up rows, against brute force, round trips or stated results."""

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import decontaminate, inner_product, language, lines, packing, secrets, simhash, surrogates, token_files, tokens, toxicity

WORDS = "river stone light winter garden open quiet field early morning walk across seven small boats under heavy clouds".split()
DOCS = "doc_id long, text string, extra int"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, nulls, an empty and a long text, and an extra column."""
    rng = random.Random(3)
    texts = ["\n".join(prose(rng, 12) for _ in range(4)) for _ in range(30)]
    texts += texts[:5] + [texts[6].replace(texts[6].split()[3], "changed", 1), None, "", "  \n ", "12 34", prose(rng, 6000)]
    return spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def test_pieces_have_the_ids_of_the_whole_text():
    encode = tokens.encoder(tokens.default_tokenizer())
    for text in ["", "it's  two  spaces\n\n\nand\tmore ", "Élan où? 100% <|endoftext|> x", "漢字 text", "a b \x1c c", " lead", "trail  "]:
        assert encode.encode(text) == encode.whole(text)


def test_token_file_image_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1024, 5000):
        ids = np.where(rng.random(n) < 0.02, 2**32 - 1, rng.integers(0, 50, n)).astype(np.uint32)
        doc_ids, counts, back = token_files.decode_image(token_files.encode_image(np.arange(1), np.array([n]), ids))
        assert (back == ids).all() and counts.tolist() == [n] and doc_ids.tolist() == [0]


def test_token_files_keep_order_and_ids(spark, docs, empty, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "a"), tokens.default_tokenizer(), 2, ids_per_image=500)
    got, start = rows(token_files.read_token_files(spark, str(tmp_path / "a"))), 0
    encode = tokens.encoder(tokens.default_tokenizer())
    for doc_id, row in sorted(rows(docs).items()):
        ids = encode.whole(row.text or "") + (2).to_bytes(4, "little")
        assert (got[doc_id].start, bytes(got[doc_id].ids)) == (start, ids)
        start += len(ids) // 4
    token_files.write_token_files(empty, str(tmp_path / "b"), tokens.default_tokenizer(), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_packing_places_every_id_once(docs, empty):
    got = packing.pack_documents(docs, tokens.default_tokenizer(), length=64).toPandas()
    encode = tokens.encoder(tokens.default_tokenizer())
    for doc_id, row in rows(docs).items():
        ids, at = encode.whole(row.text or "") + bytes(4), 0
        for piece in got[got.doc_id == doc_id].sort_values("start").to_dict("records"):
            assert piece["start"] == at and piece["ids_crc32"] == zlib.crc32(ids[4 * at : 4 * (at + piece["length"])])
            at += piece["length"]
        assert 4 * at == len(ids)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert packing.pack_documents(empty, tokens.default_tokenizer()).count() == 0


def test_language_of_unseen_texts(spark, docs, empty):
    known = [(k, t, lang) for k, (t, lang) in enumerate([("the cat and the dog went there", "en"), ("le chat et la souris sont partis", "fr")] * 3)]
    trees = language.learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "then the cat", 0), (2, "la souris et le chat", 0), (3, None, 0), (4, "12 !", 0), (5, "", 0)], DOCS)
    assert [r.lang_pred for r in language.identify_languages(asked, trees).orderBy("doc_id").collect()] == ["en", "fr", "und", "und", "und"]
    assert language.identify_languages(empty, trees).columns == ["doc_id", "text", "extra", "lang_pred", "score"]
    none = language.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify_languages(asked, none).collect()} == {"und"}


def test_toxicity_learns_words(spark, docs, empty):
    rng = random.Random(5)
    texts = [(k, prose(rng, 30) + (" nastyword" if k % 3 == 0 else ""), 0) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)], "doc_id long, toxic int")
    frame = spark.createDataFrame(texts, DOCS)
    machine = toxicity.learn_toxicity(frame, labels)
    scored = rows(toxicity.score_toxicity(frame, machine))
    assert all((scored[k].score >= 0.5) == (k % 3 == 0) for k in range(200, 300))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, machine).collect())
    untaught = toxicity.learn_toxicity(frame, labels.limit(0))
    assert toxicity.score_toxicity(empty, untaught).count() == 0


def test_toxicity_learns_a_pair_of_harmless_words_among_many():
    """Made-up texts that are toxic where both of two words stand or neither, among over 5,000 other words."""
    rng = random.Random(6)
    vocabulary, texts, marks = [f"w{k}" for k in range(5400)], [], []
    for _ in range(4000):
        first, second = rng.random() < 0.5, rng.random() < 0.5
        texts.append(" ".join(rng.sample(vocabulary, 40) + ["alpha"] * first + ["betas"] * second))
        marks.append(first == second)
    found = [toxicity.hashed_terms(t) for t in texts]
    machine = toxicity.FactorizationMachine(np.unique(np.concatenate(found)))
    machine.fit([machine.present(h) for h in found[:3000]], np.array(marks[:3000], np.float32))
    assert np.mean([(machine.probability(h) >= 0.5) == m for h, m in zip(found[3000:], marks[3000:])]) > 0.9


def test_toxicity_does_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(5)
    texts = [(k, prose(rng, 30) + (" nastyword" if k % 3 == 0 else ""), 0) for k in range(100)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(100)], "doc_id long, toxic int")
    one, other = (toxicity.learn_toxicity(spark.createDataFrame(t, DOCS), labels) for t in (texts, rng.sample(texts, 100)))
    assert (one.weight == other.weight).all() and (one.factor == other.factor).all()


def test_covering_masks_hide_any_positions():
    masks, rng = [m % 2**64 for m in simhash.covering_masks(4)], random.Random(1)
    for _ in range(2000):
        differing = sum(1 << k for k in rng.sample(range(64), 4))
        assert any(not m & differing for m in masks)


def test_near_duplicate_groups_match_brute_force(docs, empty):
    got = rows(simhash.near_duplicates(docs, 4, 4))
    prints = {d: r.fingerprint % 2**64 for d, r in got.items()}
    for doc_id, row in got.items():
        reached, queue = {doc_id}, [doc_id]
        while queue:
            here = prints[queue.pop()]
            new = {d for d, p in prints.items() if (p ^ here).bit_count() <= 4} - reached
            reached |= new
            queue += new
        assert row.component_id == min(reached)
    assert got[30].component_id == 0 and simhash.near_duplicates(empty, 4, 4).count() == 0


def test_stars_connect_what_their_links_connect():
    links = pd.DataFrame({"src": [5, 4, 3, 9, -2, 9], "dst": [4, 3, 2, 8, 2, 8]})
    (stars,) = simhash.as_stars([links])
    assert sorted(zip(stars.src, stars.dst)) == [(-2, 2), (-2, 3), (-2, 4), (-2, 5), (8, 9)]
    assert not len(next(simhash.as_stars([links[:0]])))


def test_large_groups_of_fingerprints_are_linked_in_blocks(spark):
    values = [(1 << a) | (1 << b) for a in range(20) for b in range(20)]
    distinct = spark.createDataFrame([(v,) for v in sorted(set(values))], "fingerprint long")
    links = simhash.near_links(distinct, 4, block=16).collect()
    seen = {values[0]}
    for _ in range(5):
        seen |= {x for r in links if {r.src, r.dst} & seen for x in (r.src, r.dst)}
    assert seen == set(values)


def test_benchmark_passages(spark, docs, empty):
    rng = random.Random(9)
    item = prose(rng, 40)
    near = item.split()
    near[0] = "other"
    asked = docs.select("doc_id", "text").union(spark.createDataFrame([(100, f"before {item.upper()}. after"), (101, prose(rng, 50) + " ".join(near)), (102, " ".join(item.split()[:15]))], "doc_id long, text string"))
    items = spark.createDataFrame([(1, item), (2, None), (3, "two words")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_contamination(asked, items).collect()} == {(100, 1), (101, 1)}
    assert decontaminate.find_contamination(empty, items).count() == 0 and decontaminate.find_contamination(docs, items.limit(0)).count() == 0


def test_benchmark_item_longer_than_the_document(spark):
    item = prose(random.Random(9), 44)
    texts = [(1, item.rsplit(" ", 1)[0]), (2, item.split(" ", 1)[1]), (3, " ".join(item.split()[:30]))]
    got = decontaminate.find_contamination(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {(r.doc_id, r.similarity, r.first_word) for r in got.collect()} == {(1, 39 / 40, 0), (2, 39 / 40, 0)}


def test_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(x) for x in rng.normal(size=8) * rng.lognormal()] for _ in range(400)]
    table = [(k, v) for k, v in enumerate(vectors + vectors[:20])] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [1.0])]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    got = inner_product.top_inner_products(frame, frame.filter("vec_id % 20 = 0"), k=5, queries_per_pass=7, sample_rows=30).collect()
    whole = np.zeros((421, 8), np.int64)
    for k, v in enumerate([*vectors, *vectors[:20], [1.0]]):
        whole[k, : len(v)] = np.floor(1024 * np.array(v, np.float32).astype(float))
    ids = np.array([*range(420), 903])
    expected = {(int(q), int(ids[c])) for q in range(0, 420, 20) for c in [c for c in np.lexsort((ids, -(whole @ whole[q]))) if c != q][:5]}
    assert {(r.query_id, r.vec_id) for r in got if r.query_id < 900} == expected
    assert inner_product.top_inner_products(frame.limit(0), frame.limit(0)).count() == 0


@pytest.mark.parametrize("largest", [2**10, 2**29])
def test_inner_products_are_exact_for_many_and_few_pairs(largest):
    rng = np.random.default_rng(5)
    queries, vectors = rng.integers(-largest, largest, (30, 6)), rng.integers(-largest, largest, (40, 6))
    block = inner_product.Queries(np.arange(30), queries, np.eye(6), 3)
    norm = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    for share in (1.0, 0.01, 0.0):
        q, c = np.nonzero(rng.random((30, 40)) < share)
        assert (block.scores(q, c, vectors, norm) == (queries @ vectors.T)[q, c]).all()


def test_only_scores_that_can_be_among_the_largest_are_kept():
    rng = np.random.default_rng(6)
    queries, vectors = rng.integers(-99, 99, (5, 8)), rng.integers(-99, 99, (60, 8))
    block = inner_product.Queries(np.arange(5), queries, np.eye(8), 4)
    scores = queries @ vectors.T
    block.least = np.sort(scores, axis=1)[:, -2].astype(float)
    block.offer(np.arange(100, 160), vectors)
    assert sorted(block.best[:, 1]) == sorted(np.sort(scores, axis=1)[:, -2:].ravel())


def test_inner_products_of_repeated_ids(spark):
    rng = np.random.default_rng(7)
    ids = [*range(40), 0, 0, 7, 11]
    vectors = rng.integers(-5, 5, (44, 4))
    vectors[40] = vectors[0]
    frame = spark.createDataFrame([(k, [float(x) for x in v]) for k, v in zip(ids, vectors)], "vec_id long, embedding array<float>")
    got = inner_product.top_inner_products(frame, frame.filter("vec_id < 10"), k=3, scale=1, queries_per_pass=4, sample_rows=9).collect()
    expected = []
    for query in range(10):
        rows = [(-int(v @ w), other) for k, v in zip(ids, vectors) if k == query for other, w in zip(ids, vectors) if other != query]
        expected += [(query, rank, other, -score) for rank, (score, other) in enumerate(sorted(rows)[:3], 1)]
    assert sorted(tuple(r) for r in got) == expected


def test_doubtful_secrets_need_a_complement(spark, empty):
    """The credentials are made up for the test."""
    key = "Ab1" * 13 + "x"
    texts = [f"login: anna {key}", f"alone {key}", "see https://example.org/a", "password=abc password=abcdefghijkl", None]
    got = secrets.find_secrets(spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], DOCS))
    text = {r.doc_id: r.spans for r in got.select("doc_id", secrets.listed(F.concat("certain", "linked")).alias("spans")).collect()}
    assert text == {0: "identity:0:11,key:12:52", 1: "", 2: "", 3: "assign:13:34", 4: ""}
    assert secrets.find_secrets(empty).count() == 0


def test_short_passwords_count_with_what_they_open(spark):
    """The credentials are made up for the test."""
    texts = ["user=root password=hunter2 mysql://db.host/x", "password=hunter2"]
    got = secrets.find_secrets(spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], DOCS))
    spans = {r.doc_id: (len(r.certain), r.spans) for r in got.select("doc_id", "certain", secrets.listed(F.col("linked")).alias("spans")).collect()}
    assert spans == {0: (0, "identity:0:9,short:10:26,endpoint:27:44"), 1: (0, "")}


def test_surrogates_are_distinct_and_consistent(spark, docs, empty):
    """People, numbers and addresses are made up for the test."""
    texts = ["Mrs. Anna Smith and Mr. Smith, (212) 555-1234", "call +1 212-555-1234 or mail a.b@c.org, A.B@C.org", None]
    got = rows(surrogates.replace_personal_data(spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], DOCS), "key"))
    names = got[0].text.replace(",", "").split()
    assert names[0] == "Mrs." and names[1].endswith("a") and names[2] == names[5] and "Smith" not in got[0].text
    digits = ["".join(c for c in got[k].text.split("or mail")[0] if c.isdigit()) for k in (0, 1)]
    assert digits[1] == "1" + digits[0] and got[1].text.split("mail ")[1].split(", ")[0] == got[1].text.split(", ")[1]
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.format_string("10.1.%d.%d", F.floor(F.col("id") / 250), F.col("id") % 250).alias("text"))
    assert surrogates.replace_personal_data(many, "key").select("text").distinct().count() == 3000
    assert surrogates.replace_personal_data(empty, "key").columns == [*DOCS.replace(",", "").split()[::2], "n_entities"]


def test_names_are_replaced_wherever_the_document_has_them(spark):
    """The people are made up for the test."""
    texts = [
        "Mr. John Smith came. Smith said so, and John's friend too. The Smithy stays.",
        "Dr. Jane Doe met Mr. Jean-Luc Picard and Prof. Dr. Ludwig J. van der Berg O'Hara.",
        "Smith is not known here. Elm Dr. The house.",
        "Mr. He came. He left.",
    ]
    got = rows(surrogates.replace_personal_data(spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], DOCS), "key"))
    first = got[0].text.replace(".", "").replace("'s", "").split()
    assert first[2] == first[4] and first[1] == first[8] and got[0].text.endswith(" friend too. The Smithy stays.") and got[0].n_entities == 3
    assert not any(name in got[1].text for name in ("Jane", "Doe", "Jean", "Luc", "Picard", "Ludwig", "Berg", "Hara")) and " J. van der " in got[1].text
    assert got[2].text == texts[2] and not got[3].text.startswith("Mr. He ") and got[3].text.endswith(" came. He left.")


def test_texts_are_searched_for_all_personal_data_once(spark, docs):
    plan = surrogates.replace_personal_data(docs, "key")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(text") == 2  # names after titles, then everything


def test_surrogates_that_clash_with_real_addresses_on_odd_rows(spark):
    """Addresses and numbers are made up for the test."""

    def replaced(texts):
        frame = spark.createDataFrame([(k, t) for k, t in texts], "doc_id long, text string")
        return sorted(((r.doc_id, r.text, r.n_entities) for r in surrogates.replace_personal_data(frame, "key").collect()), key=str)

    odd = [(1, "mail a@b.org"), (1, "mail a@b.org"), (1, "call v1.2.3.4 or +1 212-555-1234"), (None, "mail a@b.org"), (2, None), (3, ""), (4, "@ 12 (3) + Mr. x")]
    before = replaced(odd)
    first = next(text for k, text, _ in before if k == 1 and text.startswith("mail"))
    after = replaced([*odd, (5, first)])
    assert [n for *_, n in before] == [2, 1, 1, 0, 0, 0, 1] and len(after) == 8
    again = {text for k, text, _ in after if k == 1 and text.startswith("mail")}
    assert len(again) == 1 and first not in again
    assert [r for r in before if r[0] in (2, 3, 4)] == [r for r in after if r[0] in (2, 3, 4)] == [(2, None, 0), (3, "", 0), (4, "@ 12 (3) + Mr. x", 0)]


def test_deletion_keys_are_those_of_the_shorter_lines(spark):
    frame = spark.createDataFrame([("a b a c".split(),), (["x"],)], "words array<string>")
    for row in frame.select("words", lines.deletion_keys(F.col("words")).alias("keys")).collect():
        shorter = spark.createDataFrame([(k, row.words[:k] + row.words[k + 1 :]) for k in range(len(row.words))], "k int, words array<string>")
        assert row["keys"] == [r.key for r in shorter.orderBy("k").select(lines.line_key(F.col("words")).alias("key")).collect()]


def test_repeated_lines(spark, docs, empty):
    line = "one two three four five six seven eight nine"
    texts = [line + "\nab", line.replace("four", "4") + "\nab", line.replace("five ", "") + "\n", "new " + line, line.replace("one two", "1 2"), line + "\nkept line here", None, ""]
    frame = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], DOCS)
    assert [r.dropped for r in lines.line_repeats(frame).orderBy("doc_id").collect()] == [[], [0], [0], [0], [], [0], [], []]
    assert rows(lines.drop_repeated_lines(frame))[5].text == "kept line here"
    whole = "".join(docs.select(F.array_join(lines.text_lines(F.col("text")), "").alias("t")).filter("t is not null").toPandas().t)
    assert whole == "".join(r.text or "" for _, r in sorted(rows(docs).items()))
    assert lines.drop_repeated_lines(empty).count() == 0


def test_other_columns_stay_when_lines_are_dropped(spark):
    line = "one two three four"
    frame = spark.createDataFrame([(1, line + "\nx y z", "a", 1, 2), (2, line, "b", 3, 4), (2, line, "b", 3, 4), (3, None, None, 5, 6)], "doc_id long, text string, kept string, dropped int, n_lines int")
    got = sorted(tuple(r) for r in lines.drop_repeated_lines(frame).collect() if r.text is not None)
    assert got == [(1, line + "\nx y z", "a", 1, 2), (2, "", "b", 3, 4), (2, "", "b", 3, 4)]
    assert lines.drop_repeated_lines(frame).columns == frame.columns


def test_very_long_lines(spark):
    rng = random.Random(8)
    words = prose(rng, 100_000).split()
    texts = [" ".join(words), " ".join(words[:50_000] + words[50_001:]), prose(rng, 40_000)]
    frame = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], DOCS)
    assert [bool(r.text) for r in lines.drop_repeated_lines(frame).orderBy("doc_id").collect()] == [True, False, True]


def test_long_lines_repeat_after_an_inserted_word_and_in_passages(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(400)]
    texts = [" ".join(words)] + [" ".join(words[:k] + ["new"] + words[k:]) + "\nkept line here" + str(k) for k in range(0, 400, 9)]
    passage = " ".join(words[100:300])
    texts += [prose(rng, 37) + " " + passage + " " + prose(rng, 50), " ".join(words[:-1]), prose(rng, 5000)]
    frame = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], DOCS)
    assert "".join(r.t for r in frame.select("doc_id", F.array_join(lines.text_lines(F.col("text")), "").alias("t")).orderBy("doc_id").collect()) == "".join(texts)
    left = rows(lines.drop_repeated_lines(frame))
    assert left[0].text == texts[0] and left[len(texts) - 1].text == texts[-1]
    assert [left[k].text for k in range(1, len(texts) - 3)] == [f"kept line here{k}" for k in range(0, 400, 9)]
    assert len(left[len(texts) - 3].text.split()) < 87 + 100 and left[len(texts) - 2].text == ""


def test_surrogates_of_dense_numbers(spark):
    """Made-up numbers that fill all of a form's places: each gets another one, all distinct, and short ones are no phone numbers."""
    texts = ["+1000", "+1250 points"] + [f"+1555{k:03d}" for k in range(1000)] + [f"10.0.{k // 256}.{k % 256}" for k in range(600)] + [f"4111 1111 1111 {k:04d}" for k in range(300)]
    got = [r.text for r in surrogates.replace_personal_data(spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], DOCS), "key").orderBy("doc_id").collect()]
    assert got[:2] == texts[:2] and all(a != b for a, b in zip(got[2:], texts[2:])) and len(set(got)) == len(texts)

    def valid(number):
        digits = [int(c) for c in reversed(number) if c.isdigit()]
        return sum(d if k % 2 == 0 else d // 5 + d * 2 % 10 for k, d in enumerate(digits)) % 10 == 0

    assert [valid(t) for t in got[-300:]] == [valid(t) for t in texts[-300:]]
