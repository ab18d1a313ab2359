"""Structured Streaming versions of the counting jobs.

Each job reads its input table as a file stream, keeps running aggregates in
Spark's checkpointed state store (so a stop and restart neither loses nor repeats
input), and publishes every micro-batch's changed rows into a ``ChangeLog`` table
on the shared folder. Publishing is idempotent: a replayed batch overwrites its own
folder.
"""
