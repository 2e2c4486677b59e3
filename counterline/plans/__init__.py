"""Composite jobs built from several operators: nested reports, exports and full replays."""
