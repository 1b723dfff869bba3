"""Sources and sinks: landed raw tables, the current indicator store, tables and CSV."""
