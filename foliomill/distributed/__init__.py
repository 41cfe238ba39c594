"""Distributed primitives that keep partitions balanced under heavy key skew."""
