"""DataFrame transformations for building the grid, computing its features and validating their keys."""
