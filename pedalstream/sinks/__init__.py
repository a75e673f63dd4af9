"""Writers: the Parquet archive, warehouse tables and the message topic."""
