"""Queries and whole jobs over the raw tables.

Every query function takes ``(spark, base_dir)``, reads the tables it needs
from ``base_dir`` with their declared schemas, and returns a lazy DataFrame.
Where a query's result can be stated in SQL, an ``*_SQL`` constant beside it
says the same thing in portable SQL over views named after the tables; the
tests compare the two.
"""
