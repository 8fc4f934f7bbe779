"""Transform raw rows into cleaned sales and model them as a star schema."""
