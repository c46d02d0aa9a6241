"""Structured Streaming jobs that keep learner results current as the logs arrive.

Every job reads a log folder as a file stream, keeps its running state in
Spark's checkpointed state store or in a ``VersionedStore`` merged from
``foreachBatch`` (one commit per micro-batch id, so a replayed micro-batch
counts once), and ends equal to the batch job over all rows.
"""
