"""Structured Streaming versions of the moderation and order jobs.

Every stream writes through ``foreachBatch`` into tables keyed so that replaying a
micro-batch (after a crash, from the checkpoint) rewrites exactly what that batch
wrote before: restarts never lose rows and never repeat them.
"""
