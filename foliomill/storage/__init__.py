"""Storage on the shared file system: paths, intermediate tables, and committed versions."""
