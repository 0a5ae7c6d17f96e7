"""Read-only reports on sales, markets, products and customers."""
