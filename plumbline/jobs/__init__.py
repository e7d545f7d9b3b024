"""Scheduled batch jobs. Each takes an exports directory and an output directory, and returns an audit summary."""
