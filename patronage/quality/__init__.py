"""Data quality checks on sources and outputs: profiling, validation, key integrity, reconciliation and feed monitoring."""
