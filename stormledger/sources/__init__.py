"""Readers for input tables and landing folders, and writers for the stored layers."""
