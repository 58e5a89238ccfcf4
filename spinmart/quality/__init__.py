"""Data quality: delivery profiling, constraint audits and catalogue match diagnostics."""
