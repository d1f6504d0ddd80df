"""Readers and writers for feeds, deliveries, stored tables and scratch space."""
