SELECT *, lower(status) AS status_clean FROM shop_orders
