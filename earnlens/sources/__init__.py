"""Readers for landed inputs and writers for tables, reports and exports."""
