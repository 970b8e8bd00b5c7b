"""Writers: search index, record topic, JSON snapshot, stage files, metrics table."""
