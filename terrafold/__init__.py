"""Lidar point clouds, elevation layers, viewsheds and map tiles on Apache Spark."""

__version__ = "0.2.0"
