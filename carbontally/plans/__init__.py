"""Multi-step pipelines that keep stored tables up to date and can be restarted at any point."""
