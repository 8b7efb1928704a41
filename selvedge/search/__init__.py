"""Text and embedding similarity search, and the persistent vector index."""
