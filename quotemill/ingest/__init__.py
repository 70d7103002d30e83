"""Feed ingestion into the four staging tables: polling, validation, rejected records and first-write-wins loading."""
