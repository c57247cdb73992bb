"""Readers and writers: raw tables, whole files, quoted CSV, result records, stored outputs."""
