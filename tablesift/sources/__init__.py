"""Readers and writers of the tables the audit service works on."""
