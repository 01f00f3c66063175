"""The jobs. Each takes a session and the folder of input tables, and returns its result as a DataFrame.

A job that stores something takes a ``target`` and returns what it stored, read back. Without a target it writes to a
new path in the shared folder, which it logs.
"""
