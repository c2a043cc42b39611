"""Relational and modelling building blocks: DataFrames in, DataFrames out."""
