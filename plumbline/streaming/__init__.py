"""Streaming jobs that update metrics between refreshes as export files arrive, using the same rules as batch."""
