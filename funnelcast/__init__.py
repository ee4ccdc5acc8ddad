"""Funnelcast: estimate, evaluate and explain the purchase intent of web sessions on Spark."""

__version__ = "0.1.0"
