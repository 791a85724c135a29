"""Brute-force reference implementations of the jobs in plain Python. They share no code with the library."""
