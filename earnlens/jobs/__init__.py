"""Batch jobs that modify tables. Each can be interrupted at any point and safely rerun."""
