"""Column expressions: text clean-up, date and amount parsing, hashing, fee arithmetic.

Every function maps Columns to a Column built from Spark's own functions, so it runs inside
whole-stage code generation with no Python in the data path.
"""
