"""Reading the stored and landed tables, and writing tables back."""
