"""Streaming versions of the loads and the live dashboards.

These jobs accept arbitrarily late data, so they cannot set a watermark, and tracking every id in the state store would
cause unbounded state growth. They deduplicate against their target tables instead: duplicates fall in the same calendar
period, so a batch reads only the periods it affects. Every batch is idempotent, which together with the stream's
checkpoint gives exactly-once semantics across restarts.
"""
