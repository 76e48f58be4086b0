"""Reading and writing tables, and loading uploaded sheets into the raw layer."""
