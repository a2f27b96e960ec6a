"""Reports on customers, orders, products and sales."""
