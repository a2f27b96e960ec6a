"""Bulk updates to warehouse tables, and maintenance of the summary tables derived from them."""
