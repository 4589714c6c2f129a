"""Models trained on orders and order lines."""
