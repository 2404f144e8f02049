"""Structured Streaming jobs: ingest export lines as files land and keep the main reports current.

Every job keeps its progress in a checkpoint folder and writes each
micro-batch once to a new attempt folder of the batch, committed by a
marker; readers take one committed attempt per batch, so a batch replayed
after a restart is neither repeated nor lost, and nothing is deleted.
"""
