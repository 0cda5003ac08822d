"""DataFrame transformations. Segments, wallets and folds are key columns, never looped over."""
