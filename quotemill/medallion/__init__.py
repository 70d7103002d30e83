"""Medallion pipeline from raw CSV to typed bronze, enriched silver and published gold tables."""
