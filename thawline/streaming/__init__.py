"""Tables maintained incrementally with Structured Streaming.

Corrections can arrive decades late, so no watermark could safely evict state. The streams therefore keep their state in
Parquet tables rather than in the state store, and each micro-batch recomputes only the affected rows.
"""
