"""Readers and writers: input tables, LAS files, the layer catalog and tile images."""
