"""Structured Streaming jobs: landing, live state, windows, sessions and audits.

Every job runs with a checkpoint folder, so a stopped job resumes from its
offsets and state. Sinks are either Spark's exactly-once file sink or
``foreachBatch`` writers that replace the output of a batch ID, so a retried
micro-batch never adds rows twice.
"""
