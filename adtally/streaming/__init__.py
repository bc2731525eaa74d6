"""Structured Streaming forms of the loads: landed files arrive as a stream and are upserted per micro-batch."""
