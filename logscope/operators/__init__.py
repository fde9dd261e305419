"""DataFrame-to-DataFrame operators over query logs and event tables."""
