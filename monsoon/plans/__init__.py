"""End-to-end jobs that write several outputs and collect job counters while writing."""
