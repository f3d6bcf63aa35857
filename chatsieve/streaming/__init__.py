"""Structured Streaming jobs that reuse the batch operators and resume exactly where they stopped.

No job sets a watermark, because redelivered messages must be deduplicated and late messages counted
however late they arrive. State that grows with the stream is therefore stored on disk, in RocksDB.
"""
