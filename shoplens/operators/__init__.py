"""Relational operators over the shop tables: DataFrames in, DataFrames out."""
