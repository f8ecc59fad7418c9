"""Jobs that prepare text corpora for language-model training: filtering,
deduplication, scoring, tokenizing, sharding and packing."""
