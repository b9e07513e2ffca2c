"""Feature engineering, cross-validated regression, blending and profiling for large tables."""

__version__ = "0.2.0"
