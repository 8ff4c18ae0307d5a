"""Read-only data quality audits for the message log, Bronze and Silver. Findings are returned as DataFrames."""
