"""Sinks and table maintenance: partitioned landing, archives, compaction, stores."""
