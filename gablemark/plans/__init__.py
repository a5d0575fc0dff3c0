"""End-to-end pipelines that chain jobs from the other packages."""
