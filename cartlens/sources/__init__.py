"""Readers of the behaviour log and of landed CSV deliveries."""
