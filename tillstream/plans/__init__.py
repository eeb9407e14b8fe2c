"""Business rules and batch reports.

Each module first defines its rules as DataFrame transformations. Entry points that take
``(spark, data_dir)`` then apply them to a directory of input tables.
"""
