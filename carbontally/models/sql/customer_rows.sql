SELECT * FROM allocated_rows WHERE NOT is_admin_project
