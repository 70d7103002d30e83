"""Data quality audits for issues that loads silently tolerate: malformed files, schema drift, gaps and bad quotes."""
