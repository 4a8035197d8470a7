"""Tables that jobs write: the per-user totals table and the sale detail table."""
