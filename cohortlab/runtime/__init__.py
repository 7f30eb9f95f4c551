"""Sessions, shared storage, size checks and concurrency: what every job needs from the cluster."""
