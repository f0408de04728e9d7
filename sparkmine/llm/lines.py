"""Repeated lines across documents, exact or one word apart.

Lines one word apart become equal when the right word is deleted, so every line
emits its variants without each of its words as hashed keys, and lines meet where keys
are equal.  Two facts keep this small.  Lines one word apart share their first or their last half, so only
lines that share a half with another one emit variants.  And lines that
lack the same word place and are equal otherwise are all one word apart, so each
key needs its earliest line alone, never its pairs.

A line longer than ``LINE_WORDS`` words is compared as a whole and also in pieces, so that
passages of it are found that repeat elsewhere.  The words themselves say where it is cut, so the
pieces of two copies fall into step again after a word that only one of them has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import documents, stored

LINE_WORDS = 64
BLANK = r"[ \t\x0B\f\r]"
#: Words without a cut place between them, at least, but for the last piece of a line.
PIECE_WORDS = 8


def word_before(group: int, meets: bool) -> str:
    """A word and the blanks after it, if the next word starts with its last letter, or does not."""
    return rf"\S++(?<=(\S)){BLANK}++(?=\S)(?{'=' if meets else '!'}\{group})"


#: A long line is cut between two words that share a letter there, unless two others did so just before.  A last word is not cut off alone.
PIECE = (
    rf"{BLANK}*+(?:(?:{word_before(1, False)}){{0,{PIECE_WORDS - 2}}}+{word_before(2, True)})*+(?:{word_before(3, False)})*+"
    rf"\S++{BLANK}*+(?:\S++{BLANK}*+(?![^\n]))?+\n?"
)
#: Parts that together are the whole text: lines, pieces of long lines, blank lines, trailing blanks.
LINE = rf"(?<![^\n]){BLANK}*+(?:\S++{BLANK}*+){{1,{LINE_WORDS}}}+(?:\n|\z)|{PIECE}|{BLANK}*+\n|{BLANK}++"


def text_lines(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(LINE), F.lit(0))


def compared_spans(lines: Column) -> Column:
    """(line, pieces) of all that is compared in text_lines(): each part, and each line of several pieces as a whole."""

    def places(which: Callable[[Column, Column], Column]) -> Column:
        return F.filter(F.transform(lines, lambda line, k: F.when(which(line, k), k)), lambda k: k.isNotNull())

    def span(line: Column, pieces: Column) -> Column:
        return F.struct(line.alias("line"), pieces.alias("pieces"))

    starts = places(lambda line, k: (k == 0) | F.get(lines, k - 1).endswith("\n"))
    ends = places(lambda line, k: (k == F.size(lines) - 1) | line.endswith("\n"))
    wholes = F.filter(F.zip_with(starts, ends, lambda start, end: span(start, end - start + 1)), lambda s: s["pieces"] > 1)
    return F.concat(F.transform(lines, lambda line, k: span(k, F.lit(1))), wholes)


def span_text(lines: Column, span: Column) -> Column:
    return F.when(span["pieces"] == 1, F.get(lines, span["line"])).otherwise(F.array_join(F.slice(lines, span["line"] + 1, span["pieces"]), ""))


def line_words(line: Column) -> Column:
    return F.split(F.btrim(line, F.lit(" \t\r\n")), " ")


def has_words(line: Column, least: int) -> Column:
    return line.rlike(rf"^\s*+(?:\S++\s++){{{least - 1}}}\S")


def half_keys(line: Column, n: Column) -> Column:
    """Hashes of the first and last half of a line of ``n`` words.  Lines with an odd number of words, or one more
    word, round differently, so both roundings are given."""

    def halves(m: Column) -> list[Column]:
        return [F.xxhash64(F.lit(k), m, F.call_function("substring_index", line, F.lit(" "), way)) for k, way in enumerate((m, -m))]

    return F.array_distinct(F.array(*halves(F.shiftright(n, 1)), *halves(F.shiftright(n - 1, 1))))


def without(words: Column, place: Column) -> Column:
    return F.concat(F.slice(words, F.lit(1), place - 1), F.slice(words, place + 1, F.size(words)))


def line_key(words: Column) -> Column:
    """A hash of a line: those of its words with their places, combined by exclusive or."""
    return F.aggregate(F.transform(words, lambda word, k: F.xxhash64(word, k)), F.lit(0).cast("bigint"), lambda key, h: key.bitwiseXOR(h))


def deletion_keys(words: Column) -> Column:
    """For each word of a line, the line_key() of the line without it.

    One pass gives all: from one word to the next, the key takes in the word before at its own
    place and gives up the word that is now missing, which had moved up by one.  The pass goes over stretches of
    ``LINE_WORDS`` words, so that the time stays in proportion to the length of the line.
    """
    placed = F.transform(words, lambda word, k: F.struct(F.xxhash64(word, k).alias("own"), F.xxhash64(word, k - 1).alias("moved")))
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(LINE_WORDS))
    nothing = F.array().cast("array<bigint>")

    def leave_out(state: Column, h: Column) -> Column:
        key = state["rest"].bitwiseXOR(h["moved"])
        return F.struct(key.bitwiseXOR(h["own"]).alias("rest"), F.array_append(state["keys"], key).alias("keys"))

    def go_on(state: Column, stretch: Column) -> Column:
        done = F.aggregate(stretch, F.struct(state["rest"].alias("rest"), nothing.alias("keys")), leave_out)
        return F.transform(F.array(done), lambda d: F.struct(d["rest"].alias("rest"), F.array_append(state["keys"], d["keys"]).alias("keys")))[0]

    def all_keys(placed: Column) -> Column:
        all_moved = F.aggregate(placed, F.lit(0).cast("bigint"), lambda key, h: key.bitwiseXOR(h["moved"]))
        start = F.struct(all_moved.alias("rest"), F.array().cast("array<array<bigint>>").alias("keys"))
        return F.flatten(F.aggregate(F.transform(starts, lambda at: F.slice(placed, at, LINE_WORDS)), start, go_on, lambda state: state["keys"]))

    # an array of one makes ``placed`` a variable, so that it is computed once
    return F.transform(F.array(placed), all_keys)[0]


def near_repeats(firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, span): lines of ``firsts`` (doc_id, span, halves) of which an earlier one is one word apart."""
    halves = firsts.select("doc_id", "span", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    asked = halves.join(shared, "half", "left_semi").groupBy("doc_id").agg(F.collect_set("span").alias("asked"))
    texts = docs.select("doc_id", "text").join(asked, "doc_id").select("doc_id", "asked", text_lines(F.col("text")).alias("lines"))
    chosen = texts.select("doc_id", F.explode(F.transform("asked", lambda s: F.struct(s.alias("span"), span_text(F.col("lines"), s).alias("text")))).alias("l"))
    lines = stored(chosen.select(F.struct("doc_id", "l.span").alias("id"), line_words(F.col("l.text")).alias("words")))

    variants = lines.select("id", F.posexplode(deletion_keys(F.col("words"))).alias("at", "key")).select("id", (F.col("at") + 1).alias("place"), "key")
    earliest = variants.groupBy("key", "place").agg(F.min("id").alias("other"), F.count("*").alias("n")).filter(F.col("n") > 1).drop("n")
    replaced = variants.join(earliest, ["key", "place"]).select("id", "other", "place")
    whole = lines.select(line_key(F.col("words")).alias("key"), F.col("id").alias("other"))
    inserted = variants.join(whole, "key").select("id", "other", "place")
    pairs = replaced.union(inserted).filter(F.col("id") != F.col("other")).distinct()

    a, b = F.col("words"), F.col("other_words")
    near = (without(a, F.col("place")) == b) | (without(a, F.col("place")) == without(b, F.col("place")))
    others = lines.select(F.col("id").alias("other"), F.col("words").alias("other_words"))
    later = F.greatest("id", "other").alias("id")
    return pairs.join(lines, "id").join(others, "other").filter(near).select(later).distinct().select("id.doc_id", "id.span")


def line_repeats(docs: DataFrame, least_words: int = 3, least_words_near: int = 8) -> DataFrame:
    """(doc_id, n_lines, dropped): the numbers, from 0, of lines that repeat an earlier line.

    Only lines of ``least_words`` words or more are compared, without the white space around them;
    from ``least_words_near`` words on, a line also repeats an earlier one if a single
    word was replaced, inserted or deleted.  The same holds for the pieces of long lines, each of which has a
    number of its own.  Earlier means a smaller doc_id, or further up in the same document.

    Null and empty texts have no lines.  Repeated rows of a document count as one; doc_id must tell different texts apart.
    """
    texts = docs.select("doc_id", text_lines(F.coalesce("text", F.lit(""))).alias("lines"))
    compared = F.filter(compared_spans(F.col("lines")), lambda s: has_words(span_text(F.col("lines"), s), least_words))
    # besides its lines, each document makes a row without a span that says which ones are compared; texts of lines are
    # exploded, not their places, or every line would carry the whole text
    spans = "struct<line:int,pieces:int>"
    entry = f"array<struct<span:{spans},line:string,compared:array<{spans}>,n_lines:int>>"
    null = F.lit(None)
    own = F.transform("compared", lambda s: F.struct(s, F.btrim(span_text(F.col("lines"), s), F.lit(" \t\r\n")), null, null))
    entries = F.concat(own.cast(entry), F.array(F.struct(null, null, F.col("compared"), F.size("lines"))).cast(entry))
    rows = texts.withColumn("compared", compared).select("doc_id", F.explode(entries).alias("e")).select("doc_id", "e.*")
    rows = rows.withColumn("n_words", F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
    halves = F.when(F.col("n_words") >= least_words_near, half_keys(F.col("line"), F.col("n_words")))
    hashes = [F.xxhash64(F.lit(k), F.when(F.col("span").isNull(), F.col("doc_id").cast("string")).otherwise(F.col("line"))).alias(f"hash{k}") for k in (0, 1)]
    known = rows.select(*hashes, F.col("span").isNull().alias("whole"), F.struct("doc_id", "span", halves.alias("halves"), "compared", "n_lines").alias("at"))
    firsts = stored(known.groupBy("hash0", "hash1", "whole").agg(F.min("at").alias("at")).select("at.*"))
    lines = firsts.filter(F.col("span").isNotNull())
    repeats = near_repeats(lines.filter(F.size("halves") > 0).select("doc_id", "span", "halves"), docs)
    kept = lines.select("doc_id", "span").join(repeats, ["doc_id", "span"], "left_anti").groupBy("doc_id").agg(F.collect_set("span").alias("kept"))
    repeated = F.array_except("compared", F.coalesce("kept", F.filter("compared", lambda s: F.lit(False))))
    numbers = F.flatten(F.transform(repeated, lambda s: F.sequence(s["line"], s["line"] + s["pieces"] - 1)))
    return firsts.filter(F.col("span").isNull()).join(kept, "doc_id", "left").select("doc_id", "n_lines", F.array_sort(F.array_distinct(numbers)).alias("dropped"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line; null texts and all other columns stay as they are."""
    found = line_repeats(docs).filter(F.size("dropped") > 0).select("doc_id", F.col("dropped").alias("_dropped"))
    lines = docs.join(found, "doc_id", "left").withColumn("_lines", F.when(F.col("_dropped").isNotNull(), text_lines(F.col("text"))))
    left = F.array_join(F.filter("_lines", lambda line, k: ~F.array_contains("_dropped", k)), "")
    return lines.select(*(F.coalesce(left, F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns))


def document_line_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the number of its lines and the numbers of those that repeat an earlier line."""
    return line_repeats(documents(spark, base_dir))
