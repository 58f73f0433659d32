"""Bitemporal GMV analytics on change-data-capture feeds, built on Spark DataFrames."""
