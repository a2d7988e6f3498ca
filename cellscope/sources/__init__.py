"""Readers and writers: stored trial tables, uploaded sheets, published results."""
