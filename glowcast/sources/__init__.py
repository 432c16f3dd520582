"""Sources (typed raw-table readers) and sinks (table writers)."""
