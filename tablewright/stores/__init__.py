"""The retail chain: pictures, categories, products, towns, addresses, stores, stock links, employees."""
