SELECT * FROM customer_rows WHERE region <> 'lab.vpn.internal'
