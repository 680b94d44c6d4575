"""Sources and sinks: declared-schema scans, ingestion with quarantine, keyed tables."""
