"""A Spark warehouse and market analyses for French property sales."""

__version__ = "0.2.0"
