"""Sources and sinks: landed ZIP archives, station-file lines and the stored Parquet layers."""
