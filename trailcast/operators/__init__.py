"""Reusable DataFrame operators for keyed daily panels."""
