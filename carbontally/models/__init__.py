"""Core models: staged bills and usage, emissions allocation, and the three reports."""
