"""End-to-end jobs, and each query bound to a folder of exported tables."""
