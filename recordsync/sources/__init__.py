"""Readers: input tables, describe documents, raw query pages, payloads and remote fetches."""
