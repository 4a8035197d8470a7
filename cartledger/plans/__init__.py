"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A job reads the landed tables of the folder, applies the library's operators
and returns the result lazily (sink jobs write their table first and return
it read back).
"""
