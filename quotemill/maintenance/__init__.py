"""Incremental table maintenance, and tracking of the change history that a full reload would erase."""
