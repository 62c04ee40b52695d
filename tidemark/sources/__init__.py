"""Readers for the tables and streams jobs start from."""
