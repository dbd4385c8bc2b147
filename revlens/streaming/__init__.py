"""Structured Streaming versions of the live paths.

Every stream follows one pattern: read the feed files as a stream with the
declared schema, drop repeated keys with a watermark, and hand each
micro-batch to ``foreachBatch``, which appends new keys to a ledger and
recomputes only the result groups the batch touched.  Results are bucketed
tables rewritten bucket by bucket, so replaying a micro-batch after a
restart rewrites the same rows and changes nothing.
"""
