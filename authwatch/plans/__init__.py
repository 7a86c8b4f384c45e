"""Composed jobs: each reads the tables it needs from a data folder and runs
one operator or a chain of them."""
