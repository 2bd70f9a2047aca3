"""Scalar column expressions: typing, parsing, text cleaning and calendar attributes."""
