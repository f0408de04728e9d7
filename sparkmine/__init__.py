"""sparkmine: batch data mining on Spark DataFrames.

Column profiling and min-max scaling, grouped summaries, word counts and word
co-occurrence, similar-document search with shingles, MinHash and LSH, and
rating analytics with cosine and Pearson similarity, together with the readers
and writers they need.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so it stays lazy and runs
distributed.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
