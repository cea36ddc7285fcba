"""Structured Streaming jobs that keep result tables current while exports arrive.

Every job reads its source folder as a file stream with a declared schema, keeps its state
in the query's checkpoint (under the output root) and runs with ``availableNow``: it
processes what has arrived, in micro-batches, and stops. Running it again continues from
the checkpoint, so a stopped and restarted job ends with the same tables.
"""
