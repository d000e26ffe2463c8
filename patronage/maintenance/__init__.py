"""Incremental table maintenance from delivered files. Every step is idempotent and safe to retry if interrupted."""
