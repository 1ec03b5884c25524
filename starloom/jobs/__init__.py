"""Batch jobs that write data: loads, extracts, exports and deliveries to external stores."""
