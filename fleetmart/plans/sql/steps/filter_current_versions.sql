SELECT * FROM customer_dim WHERE is_current
