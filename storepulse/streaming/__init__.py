"""Structured Streaming jobs over the shop message stream.

Every job reads the landing folder as a file stream, keeps its state in a
checkpoint, and writes through ``foreachBatch`` into catalog tables in a way
that makes a replayed micro-batch harmless: partitions keyed by batch id are
overwritten, or keyed rows are replaced by their latest value.
"""
