"""Business analytics for prices, skin types, advertised ingredients, regulation and sales."""
