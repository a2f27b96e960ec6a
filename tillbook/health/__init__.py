"""Storage, workload and dependency reports from a database's inventory and logs."""
