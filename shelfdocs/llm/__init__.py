"""Operators that turn a crawl of raw documents into training data for language models.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies each to a
folder of tables. Python code of these operators runs in Spark's Python workers, so the
package must be importable there (installed, or passed with ``--py-files``).
"""
