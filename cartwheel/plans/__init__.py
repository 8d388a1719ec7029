"""The named jobs. Each takes ``(spark, root, ...)`` and returns a DataFrame.

``root`` is the folder holding the four exports. Range parameters are
inclusive calendar dates; left as ``None`` they cover the whole table.
"""
