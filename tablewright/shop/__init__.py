"""The online shop: brands, categories, products, reviews, customers and orders."""
