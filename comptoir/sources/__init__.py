"""Readers for the delimited, text and listing inputs of the jobs."""
