"""Ready-to-run queries over a folder of the store's Parquet tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; parameters have documented defaults.
Jobs that write (loads, streams, rollups) do so into a new database in the
cluster's shared folder and return what they wrote.
"""

DEFAULT_TENANT = "tenant-a"
DEFAULT_START = "2025-09-01"
DEFAULT_END = "2025-10-01"
DEFAULT_AS_OF = "2025-12-31"
