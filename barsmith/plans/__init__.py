"""Batch jobs and model plans built from the operators."""
