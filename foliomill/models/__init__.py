"""Models trained on the service's own tables to validate or substitute for supplied predictions."""
