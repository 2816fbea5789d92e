"""Readers for the organisation list, message topics, landing folders and dataset folders."""
