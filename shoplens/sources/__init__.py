"""Typed readers and line parsers for the raw inputs."""
