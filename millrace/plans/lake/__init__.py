"""Data lake batch jobs: loading, merging, versioning, querying and model training."""
