"""Structured Streaming jobs: continuous ingest and incremental upkeep of the stored tables.

Every job reads a landing folder as a stream with a declared schema, keeps its
progress in a checkpoint folder, and writes in a way that makes a replayed
micro-batch harmless, so a stop and restart at any point ends with the same
rows as a batch run over all input.
"""
