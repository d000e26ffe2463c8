"""The individual steps of the two jobs, for tracing an exported value back to its source rows."""
