"""Input readers, feed ingestion and table storage."""
