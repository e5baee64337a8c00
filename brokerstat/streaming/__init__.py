"""Structured Streaming jobs that keep the clean store and its reports current."""
