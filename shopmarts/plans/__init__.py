"""Logical plans: the models, marts, checks and reports, composed from DataFrames."""
