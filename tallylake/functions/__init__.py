"""Column expressions that define the data lake's value formats.

All use built-in Spark functions and are independent of the session time zone and ANSI mode.
"""
