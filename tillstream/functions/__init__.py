"""Column expressions for JSON fields, date and time arithmetic, monetary amounts and text.

An argument of type ``str`` is a column name or any other SQL expression.
"""
