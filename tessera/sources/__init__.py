"""Inputs and storage: named tables, the JSON feed and document containers."""
