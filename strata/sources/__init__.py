"""Sources and sinks: declared schemas, extract readers, delimited files, warehouse storage, catalog."""
