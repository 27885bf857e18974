"""Structured Streaming versions of the incremental jobs.

Each job reads a folder of delivery files as a stream, keeps its progress
in a checkpoint folder, and merges every micro-batch into a versioned result
table, rewriting only the key buckets the batch touches where the table is
bucketed.  The sink records each batch id it has applied, so a batch that
is replayed after a stop is never counted twice.
"""
