"""The batch stages kept current from streaming feeds with Structured Streaming."""
