"""Tables maintained by Structured Streaming from the feed and from a landing directory.

Corrections can arrive a year late and must still be applied, so a watermark could never evict anything from a state
store. These streams therefore keep their state in the tables themselves: each micro-batch reads back only the
affected days, and every write is idempotent, so it can be replayed after a restart.
"""
