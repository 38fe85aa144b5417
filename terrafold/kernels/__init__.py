"""NumPy kernels that Spark tasks run on a bounded unit of work, such as a tile."""
