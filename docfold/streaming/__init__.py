"""Structured Streaming jobs: refresh, de-duplicated feed, hourly rates, edit sessions,
   bulk rejects and submission validation."""
