"""Batch jobs that build and maintain the warehouse and its report."""
