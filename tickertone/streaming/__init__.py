"""Checkpointed Structured Streaming jobs over the post and price topics.

Every job reads a topic with ``sources.messages.read_messages`` (Kafka in
production, a landed copy of the topic otherwise), keeps its progress in a
checkpoint, and writes through sinks that are idempotent per micro-batch, so
a stopped or failed query resumes without losing or repeating a record.
"""
