"""Jobs that read, derive and write: backfills, incremental syncs, retention,
replication of the user table, rollups, tenant views and reconciliation."""
