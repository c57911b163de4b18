"""Operators that turn a raw web corpus into training data.

Each module holds one operator with its own general interface; ``jobs`` holds
the functions of ``(spark, folder)`` that run them over stored tables.
"""
