"""Readers for the raw tables and the catalog DDL of the pipeline tables."""
