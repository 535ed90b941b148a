"""Batch jobs that move data from one warehouse layer to the next."""
