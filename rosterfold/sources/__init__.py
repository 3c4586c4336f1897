"""Vendor file readers, output tables and document stores."""
