"""Batch jobs that move orders and master data from the feeds to the marts."""
