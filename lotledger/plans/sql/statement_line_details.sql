SELECT * FROM items
