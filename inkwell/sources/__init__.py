"""Table sources and sinks: declared schemas, landed tables, the versioned store and JDBC export."""
