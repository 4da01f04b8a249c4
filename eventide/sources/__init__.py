"""Readers for the click-stream tables and decoders for raw topic messages."""
