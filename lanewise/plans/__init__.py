"""End-to-end jobs: the layered traffic pipeline, the quality pipeline and reports."""
