SELECT * FROM ${delivered_orders} WHERE price IS NULL
