"""DataFrame-to-DataFrame operators: parsing, per-user state, reports."""
