"""End-to-end loads: one file, many files, notifications and daily requests."""
