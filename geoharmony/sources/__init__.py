"""Readers for the raw inputs and writers for the published bundle."""
