"""Market analyses over the warehouse, and a result cache for serving them without a warehouse."""
