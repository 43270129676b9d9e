"""Jobs over tables: ready-made queries, the daily run, incremental merges and
backfills."""
