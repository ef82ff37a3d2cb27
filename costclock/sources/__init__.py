"""Readers for the raw upload tables and writers for exports."""
