"""Listing analytics on Spark: cleaning, price statistics and market reports
for large tables of used-car adverts."""

__version__ = "0.1.0"
