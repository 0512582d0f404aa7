"""Readers and writers: operational tables, the message stream, the event log."""
