"""Generic DataFrame transformations that do not depend on any particular table.

They are designed for skewed data, where one key or one set of duplicates may account for a third of all rows.
"""
