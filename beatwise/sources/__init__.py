"""Readers and writers: CSV beat lines, stream records, stored models and topics."""
