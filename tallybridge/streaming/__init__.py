"""Incremental jobs that process the data that has arrived since their last run."""
