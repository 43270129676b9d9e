"""DataFrame -> DataFrame operators: cells, detection, drill-down, reports,
incidents, data quality, lateness and explanations."""
