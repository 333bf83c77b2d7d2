"""Readers for shop tables, landing files and large datasets."""
