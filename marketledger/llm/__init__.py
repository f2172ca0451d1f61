"""Training-data preparation: deduplication, filtering, scoring, packing and
archiving of text documents."""
