"""Generic DataFrame operators: aggregation, ranking, joins, word statistics,
scaling and correlation, similarity, shingling, MinHash, LSH and graph
components.  Each takes and returns DataFrames and stays lazy unless its
docstring says it runs a job."""
