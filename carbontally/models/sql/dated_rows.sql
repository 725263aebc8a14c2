SELECT * FROM customer_rows WHERE billing_month IS NOT NULL
