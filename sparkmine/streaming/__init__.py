"""Structured Streaming jobs: running per-movie means, daily rating counts,
per-topic title word counts, and hourly meter averages with per-meter
lateness and de-duplication.

Every job reads its table as a file stream, keeps its progress and state in
a checkpoint, and writes only the rows that a micro-batch changed; readers take the
newest row of each key, so a restart neither loses nor doubles a row.
"""
