"""Production jobs that combine operators and persist their results under a storage root."""
