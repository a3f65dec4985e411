"""Jobs that ingest files from a landing directory and publish them as records."""
