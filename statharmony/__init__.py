"""Harmonize messy statistical-yearbook tables into one clean long table, on Spark."""
