"""Sources and sinks: landing tables, CSV files, file listings, table writes."""
