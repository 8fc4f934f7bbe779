"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive years after their sale and still affect deduplication, so no job sets a watermark.
Each job stores its checkpoint inside its target table, so that the two are moved or dropped together.

Spark disables adaptive query execution (AQE) in a stateful stream's session. Jobs that join or partition a
micro-batch therefore stage it and continue in the caller's session, where AQE handles skew as in any batch job.
"""
