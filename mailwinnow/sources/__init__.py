"""Read and write raw files, CSV, the input tables and versioned results."""
