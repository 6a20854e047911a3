"""Live-feed processing with Structured Streaming."""
