"""Structured Streaming jobs: activity counts, the bulk ledger, the change sync, page decoding and batch time-outs.

Every job reads a table folder as a file stream, keeps its state in a checkpoint under
the shared folder, and writes through Spark's own file sink.
"""
