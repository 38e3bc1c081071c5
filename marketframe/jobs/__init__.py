"""Batch jobs that read and write caller-supplied paths. Each can be interrupted at any point and safely rerun."""
