SELECT * FROM int_co2_allocated
