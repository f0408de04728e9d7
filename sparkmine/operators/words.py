"""Word statistics over text columns: counts, counts by key, top words per
group, word co-occurrence and whole-token keyword filters.

Tokens here are the pieces of a text split on each single space (see
``functions.text.space_tokens``): case and punctuation stay, and doubled,
leading or trailing spaces give empty tokens, which are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.text import space_tokens
from sparkmine.operators.ranking import top_k_per_group


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exploded_words(df: DataFrame, text: str, keys: dict[str, Column] | None = None, word: str = "word") -> DataFrame:
    """One row per token occurrence, with optional key columns alongside."""
    keys = keys or {}
    return df.select(*[c.alias(n) for n, c in keys.items()], F.explode(space_tokens(text)).alias(word))


def word_count(df: DataFrame, text: str, word: str | None = None) -> DataFrame:
    """Occurrences of each token of ``text``, most frequent first, then by token."""
    word = word or f"word_{text}"
    counts = exploded_words(df, text, word=word).groupBy(word).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col(word).asc())


def word_count_by(df: DataFrame, text: str, key_name: str, key: Column | str, word: str | None = None) -> DataFrame:
    """Occurrences of each token per key value (NULL keys form a group), most frequent first."""
    word = word or f"word_{text}"
    counts = (
        exploded_words(df, text, {key_name: _col(key)}, word=word)
        .groupBy(word, key_name)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.orderBy(F.col("count").desc(), F.col(key_name).asc_nulls_first(), F.col(word).asc())


def top_words_by_group(df: DataFrame, text: str, group: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent tokens of each non-NULL group, ties by token in code point order.

    Columns: group, rank (1-based int), word, count.  Counting aggregates map
    side, and the per-group ranking keeps at most ``n`` rows per group and task
    before its shuffle, so a hot group never lands whole in one task.
    """
    counts = (
        exploded_words(df.filter(F.col(group).isNotNull()), text, {group: F.col(group)})
        .groupBy(group, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_k_per_group(counts, [group], [F.col("count").desc(), F.col("word").asc()], n)
    return ranked.select(group, F.col("rank").cast("int"), "word", "count")


def word_cooccurrence(df: DataFrame, text: str, group: str, vocab: DataFrame, corpus_group: str | None = None) -> DataFrame:
    """Σ over texts of tf(a)·tf(b) for every ordered pair of a group's vocabulary words.

    ``vocab`` has columns (group, word).  Counts for a group run over that
    group's own texts, or, with ``corpus_group``, over the texts of that one
    group for every vocabulary.  The diagonal is Σ tf²; zero cells have no row.

    Each text meets its vocabulary as one array and keeps only the words in it, so no
    word becomes a row; a text makes at most |vocabulary|² pairs, which are summed before the shuffle.
    """
    # not a plain literal, which Spark would take out of the join's keys
    corpus = F.col(group) if corpus_group is None else F.when(F.col(group).isNotNull(), F.lit(corpus_group))
    words = vocab.groupBy(corpus.alias("_corpus"), F.col(group).alias("_group")).agg(F.collect_set("word").alias("_vocab"))
    texts = df.select(F.col(group).alias("_corpus"), space_tokens(text).alias("_tokens")).join(words, "_corpus")
    kept = texts.select("_group", F.filter("_tokens", lambda t: F.array_contains("_vocab", t)).alias("_words"))
    tf = F.transform(F.array_distinct("_words"), lambda w: F.struct(w.alias("word"), F.size(F.filter("_words", lambda t: t == w)).cast("long").alias("tf")))
    pairs = F.flatten(F.transform("_tf", lambda a: F.transform("_tf", lambda b: F.struct(a["word"].alias("word_a"), b["word"].alias("word_b"), (a["tf"] * b["tf"]).alias("n")))))
    rows = kept.filter(F.size("_words") > 0).select("_group", tf.alias("_tf")).select(F.col("_group").alias(group), F.inline(pairs))
    return rows.groupBy(group, "word_a", "word_b").agg(F.sum("n").alias("count"))


def has_any_token(text: Column | str, terms: list[str]) -> Column:
    """True when the text's space tokens include any of ``terms``; NULL text is False."""
    return F.coalesce(F.arrays_overlap(space_tokens(text), F.array(*[F.lit(t) for t in terms])), F.lit(False))


def keyword_filter(df: DataFrame, cols: list[str], terms: list[str]) -> DataFrame:
    """Rows where every column holds at least one of ``terms`` as a whole token."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & has_any_token(c, terms)
    return df.filter(cond)
