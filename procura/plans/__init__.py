"""End-to-end builds and publishing jobs: Silver, Gold, full refresh."""
