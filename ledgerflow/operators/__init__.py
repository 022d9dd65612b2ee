"""Table-in, table-out operators keyed by client."""
