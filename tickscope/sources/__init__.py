"""Readers and writers for topics, CSV folders, hourly tables and shared scratch storage."""
