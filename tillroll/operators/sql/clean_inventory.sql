SELECT * FROM clean_inventory
