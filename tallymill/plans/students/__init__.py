"""The student registry: a table maintained from a log of add and delete requests, and its exports."""
