SELECT * FROM int_co2_allocated WHERE NOT is_admin_project AND region <> 'lab.vpn.internal'
