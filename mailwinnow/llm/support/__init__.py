"""Shared corpus operator utilities: word batches, corpus counts, tiling, connected components."""
