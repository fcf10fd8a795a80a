"""Landing-folder jobs on Structured Streaming: ingest, clean and refresh."""
