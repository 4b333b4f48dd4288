"""Warehouse tables defined as DataFrame transformations. Nothing here reads, writes or collects."""
