"""Approximate, sketch-based profiling for tables where exact profiling is too expensive."""
