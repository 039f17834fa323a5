"""Operators that turn raw crawled text into training data.

Each module holds one operator over Spark DataFrames; :mod:`innsight.llm.queries`
applies them to the standard tables. Nothing outside this package imports it.
"""
