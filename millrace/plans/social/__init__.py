"""Social network firehose jobs: routing, search indexing, hashtags and graphs."""
