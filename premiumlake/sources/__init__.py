"""Readers for the stored tables, the raw extract lines and the fee worksheet."""
