"""Category classifier and versioned model registry."""
