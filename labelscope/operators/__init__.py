"""Operators over DataFrames: cleaning, statistics, distributions, feature
preparation, classifiers and evaluation. Modules are imported on use."""
