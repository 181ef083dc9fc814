"""Repair shop domain: jobs, mechanics, spare part orders and inventory."""
