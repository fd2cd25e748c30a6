"""Structured Streaming jobs that keep per-key feature tables up to date.

Each job reads a table as a file stream and, in ``foreachBatch``, merges the
micro-batch into versioned Parquet tables: a mergeable state table (partial
aggregates that can be re-aggregated) and the per-key feature table, into which
the keys touched by the batch are upserted. Version ``N`` is written by batch
``N`` only, so a batch replayed after a failure finds its version committed and
does nothing; Spark's checkpoint records which files each batch read, so a
stopped job resumes without losing or double counting rows.
"""
