"""Batch jobs that write to the warehouse: staging, loading, auditing and publishing reports."""
