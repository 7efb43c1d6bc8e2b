"""The star schema: a location lookup, dimensions, two order-level aggregates and fact tables."""
