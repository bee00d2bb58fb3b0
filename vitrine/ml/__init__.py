"""MLlib models trained on formula and sales data and evaluated on held-out rows."""
