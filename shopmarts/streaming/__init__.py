"""Structured Streaming jobs that keep tables current as rows arrive.

Every job reads files as a stream, checkpoints its progress in the shared folder and
writes through ``foreachBatch`` sinks that are idempotent per batch id: a batch replayed
after a restart rewrites exactly what it wrote before, so nothing is lost or counted
twice.
"""
