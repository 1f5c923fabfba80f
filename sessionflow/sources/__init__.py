"""Sources and sinks: landed JSON, partitioned Parquet zones, warehouse tables."""
