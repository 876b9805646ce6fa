"""Clean, validate, load and analyse a shop's customers, orders and order items on Spark."""

__version__ = "0.1.0"
