"""DataFrame-to-DataFrame operators of the curation, reporting and quality jobs."""
