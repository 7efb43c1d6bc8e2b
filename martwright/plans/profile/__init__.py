"""Data profiling for the raw tables: reports, overviews, sketches and samples."""
