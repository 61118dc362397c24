"""Structured Streaming versions of the reports and loads.

Progress (source offsets, files seen) and aggregation state live in a
checkpoint folder, so a stopped query restarts where it left off. Sinks
are written per micro-batch with the batch id in the path and overwrite
mode, so a batch replayed after a failure replaces its own output instead
of adding to it: every row is counted exactly once. No watermark is set:
rows are never dropped as late, however late they arrive, and the state
holds one entry per distinct group, which the categorical keys bound.
"""
