"""Writers: partitioned fact tables, idempotent upserts, quarantine, JDBC, topics."""
