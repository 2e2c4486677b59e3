"""Structured Streaming jobs: live sales totals and product sales, continuous ingest, checkout
and catalogue changes as requests arrive, and low-stock alerts."""
