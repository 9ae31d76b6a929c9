"""Reusable DataFrame operators that know nothing about any one domain."""
