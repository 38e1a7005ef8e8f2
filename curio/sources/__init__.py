"""Readers that turn landed responses and catalogue tables into DataFrames."""
