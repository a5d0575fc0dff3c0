"""The warehouse: raw rows, the full observation history, and each listing's current state."""
