"""A Spark product-catalogue warehouse that builds current state, change history and category marts from daily dumps."""

__version__ = "0.1.0"
