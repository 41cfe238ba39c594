"""Tests for the foliomill library."""
