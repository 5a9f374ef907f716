"""Batch jobs.

Each module contains DataFrame transformations and jobs that take their output locations as
arguments. A ``query_*`` function runs one of them on a directory of input tables, writing to its
``target`` or, by default, to the run's scratch directory. The ``sql`` directory contains DuckDB SQL
reference implementations of many queries, which the tests compare results against.
"""
