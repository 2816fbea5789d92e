"""Tests for the repotally library."""
