"""Streaming jobs.

Each ``start_*`` function streams from a landing directory and resumes from its checkpoint. A
companion backfill job replays a raw table through that stream and returns the final result.
The ``sql`` directory holds independent reference queries for those results in plain SQL.

No stream uses a watermark: paper forms can arrive years late and must still be processed.
"""
