"""Readers for flow tables and CSV captures, and storage for results."""
