"""Intermediate results of the core models, for tracing a reported figure back to its inputs."""
