"""Warehouse jobs that read tables, apply operators, publish the results and log each run."""
