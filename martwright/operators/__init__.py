"""Generic DataFrame transformations that take column names and contain no commerce-specific logic.

Column names follow Spark's parsing rules, so a dot refers to a nested field. Names starting with an
underscore are reserved for the operators' temporary columns.
"""
