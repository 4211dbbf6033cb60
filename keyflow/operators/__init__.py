"""DataFrame operators: keyed scans, rolling aggregates, windows, watermarks, alerts, routing."""
