SELECT category
FROM categories
