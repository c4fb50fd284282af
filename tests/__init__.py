"""Tests for the library. All generated names, addresses and IDs are synthetic."""
