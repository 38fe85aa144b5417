"""End-to-end jobs that read from input folders and write to output folders."""
