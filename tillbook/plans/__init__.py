"""Multi-step jobs that can be interrupted at any point and safely rerun."""
