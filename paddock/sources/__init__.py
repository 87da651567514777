"""Inputs: the landed tables, the lake listing and the paged HTTP API."""
