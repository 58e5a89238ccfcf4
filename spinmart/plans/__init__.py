"""Batch ETL: load raw JSON into staging tables and build the star schema from them."""
