"""Tables maintained by Structured Streaming. Late rows are never dropped, and restarts cause no data loss."""
