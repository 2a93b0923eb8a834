"""Reading and writing the supply tables."""
