"""Readers for the input tables, landed JSON payloads and the stored warehouse tables."""
