"""Similarity search and entity resolution for formulas, ingredient names, and products across catalogs."""
