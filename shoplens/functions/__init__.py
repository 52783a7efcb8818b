"""Reusable column expressions shared by sources and operators."""
