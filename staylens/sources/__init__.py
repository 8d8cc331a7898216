"""Reading the raw tables, typing them, and writing results out."""
