"""Structured Streaming jobs that keep graph and word results current as rows arrive."""
