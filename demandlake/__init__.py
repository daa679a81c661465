"""Demand, assortment and price analytics for fleets of self-service food cabinets, on Spark."""

__version__ = "0.1.0"
