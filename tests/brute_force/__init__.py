"""Naive single-machine reference implementations of the jobs, written independently of the library."""
