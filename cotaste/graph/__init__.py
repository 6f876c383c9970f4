"""Iterative algorithms on the item graph. Each iteration is staged to truncate lineage and survive executor loss."""
