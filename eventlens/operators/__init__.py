"""DataFrame-to-DataFrame operators over events, messages and metric series."""
