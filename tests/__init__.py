"""Tests for marketmill."""
