"""Profiling, income scoring and market segmentation of household records on Spark."""

__version__ = "0.2.0"
