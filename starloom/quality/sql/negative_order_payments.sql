SELECT order_id, payment_value FROM ${order_fact} WHERE payment_value < 0
