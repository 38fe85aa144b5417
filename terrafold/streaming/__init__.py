"""Structured Streaming jobs that incrementally update tables and layers as data arrives."""
