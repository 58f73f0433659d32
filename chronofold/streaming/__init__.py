"""Continuous loading of the history and the daily GMV table from feeds read as streams."""
