"""DataFrame -> DataFrame operators: decoding, keyed tables, alarms,
alignment, correlation, CSV scans and linear current models."""
