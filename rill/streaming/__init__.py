"""Structured Streaming jobs and stream operators.

Every job reads a folder of arriving files (or a message-queue topic), keeps
its progress in a checkpoint folder, and writes to a sink that is either
exactly-once (Spark's file sink) or idempotent (keyed upserts that store
totals, so replaying a micro-batch changes nothing).  Stopping a job and
starting it again with the same checkpoint resumes without loss or repeats.
"""
