"""Read inputs with explicit schemas and publish outputs to any Hadoop-compatible file system."""
