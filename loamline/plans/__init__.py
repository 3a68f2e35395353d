"""Batch jobs that extract, validate and load deliveries and maintain the master table."""
