"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

from sparkmine.llm import phrases

DOCS = "doc_id long, lang string, text string, phrase int"
LOWER = {k: k + 32 for k in range(65, 91)}


def brute_force(rows, least, longest, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    result = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= own[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000 * a * words[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        result += [(lang, n, p.decode(), -a, left, right, words[lang], -score) for n, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_collocations_match_brute_force(spark):
    """Made-up texts with words below a space in byte order, repeated words, long and null texts, and a null language."""
    rng = random.Random(4)
    words = ["The", "quick", "a\x01", "a", "b", "É", "\x00", "漢字", "new", "york"]

    def text(n):
        return "".join(rng.choice(words[: rng.randrange(2, 11)]) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ""]) for _ in range(n))

    rows = [(rng.choice(["en", "fr", None]), text(rng.randrange(60))) for _ in range(200)] + [("en", None), ("en", ""), ("de", " . "), ("en", "a a a a a a a"), ("fr", text(9000))]
    rows += [("en", "one two three four five six")] * 7
    frame = spark.createDataFrame([(k, *r, 0) for k, r in enumerate(rows)], DOCS).repartition(6)
    for least, longest, top in ((5, 5, 2000), (3, 3, 10), (20, 2, 50)):
        got = sorted(tuple(r) for r in phrases.collocations(frame, least=least, longest=longest, top=top).collect())
        assert got and got == brute_force(rows, least, longest, top)


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([(1, "en", "a b", 0)], DOCS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([], DOCS)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_counts_do_not_depend_on_how_many_words_are_counted_at_once(spark):
    frame = spark.createDataFrame([(k, "en", "a b c a b. " * 5, 0) for k in range(20)], DOCS)
    once, often = (sorted(map(tuple, phrases.phrase_counts(frame, range(0, 4), words_at_once=n).collect())) for n in (10**6, 30))
    assert once == often
