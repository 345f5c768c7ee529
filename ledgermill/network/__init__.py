"""The payment graph: accounts are nodes, and postings are edges from debit to credit account.

Iterative jobs materialize each iteration in the shared scratch directory, so losing an executor
requires recomputing only one iteration.
"""
