"""The restaurant: products, clients, tables, waiters, orders and their links."""
