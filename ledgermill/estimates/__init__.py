"""Approximate queries that use sketches and samples to avoid the shuffle cost of exact results."""
